import random
from collections import Counter

import pytest

from offerlake.llm.quality import (
    COUNT_COLUMNS,
    QualityRule,
    evaluate_quality,
    filter_quality_documents,
)
from offerlake.llm.queries import quality_report
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    assert_query_matches_sql,
    random_words,
    get_executed_plan,
    table,
    words_of,
)


def make_text(n_words: int, seed: int = 0) -> str:
    return " ".join(
        "the" if i % 4 == 0 else word
        for i, word in enumerate(random_words(n_words, seed))
    )


def count_repeated_words(words: list[str]) -> int:
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )


def test_report_matches_sql(spark, data_dir):
    assert_query_matches_sql(spark, data_dir, "quality_report")


def test_report_runs_in_single_pass_with_builtin_functions(spark, data_dir):
    plan = get_executed_plan(quality_report(spark, data_dir))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))
    assert plan.count("regexp_extract_all(") == 2


def test_counts_match_python_reference_on_random_texts(spark):
    rng = random.Random(3)
    parts = ["a ", "b ", "a ", "b\n", "\n", "\r\n", "\t", "\x0b", "\xa0", "#", "😀 "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    for row in collect_rows(evaluate_quality(table(spark, enumerate(texts)))):
        words = words_of(row["text"])
        lines = [line for line in row["text"].split("\n") if words_of(line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_symbols"], row["n_dup_lines"]) == (
            row["text"].count("#"),
            len(lines) - len(set(lines)),
        )
        assert row["n_repeat_words"] == count_repeated_words(words)


def test_rules_reject_violations_and_accept_boundary_values(spark):
    lines = [make_text(12, seed) for seed in range(10)]
    invalid_texts = {
        "n_words": make_text(9),
        "mean_word_length": make_text(20) + " " + "x" * 200,
        "symbol_ratio": make_text(20) + "###",
        "letter_word_ratio": make_text(40)
        + " "
        + " ".join(map(str, range(1000, 1011))),
        "stop_word_ratio": " ".join(random_words(50)),
        "repeat_word_ratio": make_text(40) + " " + make_text(5),
        "dup_line_ratio": "\nmenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f" •{line}" for line in lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    boundary_texts = [
        make_text(10),
        make_text(20) + "##",
        make_text(45) + " " + make_text(5),
        " ".join(random_words(49)),
    ]
    results = collect_rows(
        evaluate_quality(
            table(spark, enumerate([*invalid_texts.values(), *boundary_texts]))
        ).sort("doc_id")
    )
    assert [row["failed_rules"] for row in results] == [
        [rule_name] for rule_name in invalid_texts
    ] + [[]] * 4
    assert [row["kept"] for row in results] == [False] * len(invalid_texts) + [True] * 4


def test_quality_rules_are_configurable(spark):
    docs = table(spark, [(1, "one"), (2, "one two"), (3, "one two three")])
    assert collect_sorted_tuples(
        filter_quality_documents(docs, [QualityRule("n_words", 2, 2)]), "doc_id"
    ) == [(2,)]
    assert filter_quality_documents(docs, []).count() == 3
    with pytest.raises(ValueError, match="unknown measure"):
        evaluate_quality(docs, [QualityRule("beauty", low=1)])


def test_handles_edge_case_rows(spark):
    long_text = make_text(100_000) + " " + make_text(1_000)
    rows = [
        (1, None, "x", 1),
        (None, "", None, 2),
        (3, long_text, "y", 3),
        (3, long_text, "y", 3),
    ]
    docs = table(spark, rows, "doc_id long, text string, kept string, row int")
    assert collect_sorted_tuples(
        evaluate_quality(docs), "row", "n_words", "n_repeat_words", "kept"
    ) == [
        (1, 0, 0, False),
        (2, 0, 0, False),
        (3, 101_000, 2_000, True),
        (3, 101_000, 2_000, True),
    ]
    assert evaluate_quality(docs).columns == [
        "doc_id",
        "text",
        "row",
        *COUNT_COLUMNS,
        "failed_rules",
        "kept",
    ]
    assert collect_sorted_tuples(filter_quality_documents(docs), "doc_id", "kept") == [
        (3, "y"),
        (3, "y"),
    ]
    assert evaluate_quality(table(spark, [])).count() == 0
