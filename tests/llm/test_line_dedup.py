import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from offerlake.llm import joins, line_dedup, line_filters
from offerlake.llm.line_dedup import dedupe_lines, remove_similar_lines
from offerlake.llm.queries import deduplicated_lines, read_corpus_table
from offerlake.llm.work_tables import SHUFFLE_CLEANUP, WorkTables
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    assert_query_matches_sql,
    random_words,
    get_executed_plan,
    table,
    words_of,
)


@pytest.fixture(params=[False, True], ids=["built-in", "arrow"])
def use_arrow(request):
    return request.param


def brute_force(texts: list[str], threshold: Fraction) -> list[tuple]:
    seen_token_sets, results = [], []
    for doc_id, text in enumerate(texts):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            tokens = set(words_of(line.lower()))
            if tokens and any(
                len(tokens & other) >= threshold * len(tokens | other)
                for other in seen_token_sets
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        results.append((doc_id, "\n".join(kept_lines), removed_indices))
    return results


def make_near_duplicate_lines(seed: int) -> list[str]:
    """Generate texts whose lines are random edits of each other, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = random_words(150)
    lines = [
        rng.sample(vocabulary, rng.choice([1, 2, 4, 5, 9, 10, 20, 60, 85]))
        for _ in range(60)
    ]
    while len(lines) < 600:
        words = [word for word in rng.choice(lines) if rng.random() > 0.1]
        lines.append(words + rng.sample(vocabulary, rng.randrange(3)))
    rng.shuffle(lines)
    formatted = [
        rng.choice([" ", "\t", "  "]).join(
            rng.choice([word, word.upper()]) for word in line
        )
        for line in lines
    ]
    return [
        "\n".join(formatted[start : start + 6]) for start in range(0, len(formatted), 6)
    ]


def test_query_matches_sql(spark, data_root):
    assert_query_matches_sql(spark, str(data_root / "sf0.001"), "deduplicated_lines")


@pytest.mark.parametrize(
    "threshold, common_share", [(Fraction(4, 5), 1), (Fraction(1, 2), 0.004)]
)
def test_candidate_filters_have_no_false_negatives(
    spark, monkeypatch, threshold, common_share, use_arrow
):
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", common_share)
    monkeypatch.setattr(line_filters, "BUCKET_ENTRIES", 200)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = make_near_duplicate_lines(threshold.numerator)
    cleaned_df = remove_similar_lines(
        table(spark, enumerate(texts)),
        float(threshold),
        counters=256,
        use_arrow=use_arrow,
    )
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "clean_text", "removed_lines"
    ) == brute_force(texts, threshold)


def test_large_near_duplicate_cluster_keeps_only_first_line(spark):
    base = random_words(12)
    variants = random_words(5_000, seed=1)
    texts = [
        " ".join(base[: i % 12] + [word] + base[i % 12 :])
        for i, word in enumerate(variants)
    ]
    assert collect_sorted_tuples(
        dedupe_lines(table(spark, enumerate(texts)), counters=4096), "doc_id", "text"
    ) == [(0, texts[0])]


def test_handles_edge_case_rows(spark, use_arrow):
    long_line = " ".join(random_words(30_000))
    rows = [
        (None, "a b c d\nown", 1, 1),
        (1, None, 2, 2),
        (2, "", 3, None),
        (3, "a b c d\n\n \t\nA b c d e\n\n", 4, 4),
        (3, "a b c d\n\n \t\nA b c d e\n\n", 5, 5),
        (4, "a b c d e f", 6, 6),
        (5, long_line, 7, 7),
        (6, long_line + " more\nend", 8, 8),
    ]
    docs = table(spark, rows, "doc_id long, text string, kept int, clean_text int")
    cleaned_df = remove_similar_lines(docs, counters=64, use_arrow=use_arrow)
    assert collect_sorted_tuples(
        cleaned_df, "kept", "clean_text", "removed_lines", "n_kept_lines"
    ) == [
        (1, "own", [0], 1),
        (2, None, [], 0),
        (3, "", [], 0),
        (4, "a b c d\n\n \t\n\n", [3], 1),
        (5, "a b c d\n\n \t\n\n", [3], 1),
        (6, "", [0], 0),
        (7, long_line, [], 1),
        (8, "end", [0], 1),
    ]


def test_deduplicates_lines_across_documents_with_same_id(spark):
    cleaned_df = dedupe_lines(
        table(spark, [(1, "same line\none"), (1, "same line\ntwo")]), counters=64
    )
    assert sorted(
        "\n".join(text for (text,) in collect_sorted_tuples(cleaned_df, "text")).split(
            "\n"
        )
    ) == ["one", "same line", "two"]


def test_empty_input_returns_no_rows(spark, use_arrow):
    assert (
        remove_similar_lines(table(spark, []), counters=64, use_arrow=use_arrow).count()
        == 0
    )


def test_hash_collisions_do_not_affect_matches(spark):
    words_df = spark.range(400_000).selectExpr("md5(string(id)) AS word")
    hash_groups_df = words_df.groupBy(F.hash("word")).agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    word_a, word_b = min(
        collect_sorted_tuples(hash_groups_df.where("size(words) = 2"), "words")
    )[0]
    texts = [
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"{word_a} x y",
        f"{word_b} x y",
        word_a,
        word_b,
    ]
    cleaned_df = remove_similar_lines(table(spark, enumerate(texts)), counters=64)
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "clean_text", "removed_lines"
    ) == brute_force(texts, Fraction(4, 5))


def test_default_plan_has_no_python_udfs_and_splits_text_once(
    spark, monkeypatch, data_root
):
    plans, original_keep = [], WorkTables.keep

    def spy_keep(work_tables, df):
        if not plans:
            df.collect()
        plans.append(get_executed_plan(df))
        return original_keep(work_tables, df)

    monkeypatch.setattr(WorkTables, "keep", spy_keep)
    original_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    docs = read_corpus_table(spark, str(data_root / "sf0.001"))
    plans.append(get_executed_plan(remove_similar_lines(docs, counters=4096)))
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_cleanup
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)
    assert re.search(r"ReusedExchange \[digest", plans[0])
    # The frequency table must be looked up in place, not projected into every row.
    assert "AS masks" not in plans[0]


def test_query_has_no_python_udfs_and_splits_on_ascii_whitespace(
    spark, monkeypatch, tmp_path
):
    plans, original_keep = [], WorkTables.keep

    def spy_keep(work_tables, df):
        plans.append(get_executed_plan(df))
        return original_keep(work_tables, df)

    monkeypatch.setattr(WorkTables, "keep", spy_keep)
    texts = [f"a{space}B c" for space in " \t\v\f\r\xa0"]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    cleaned_df = deduplicated_lines(spark, str(tmp_path))
    assert not any(
        re.search("Python|Arrow|Pandas", plan)
        for plan in [*plans, get_executed_plan(cleaned_df)]
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == list(
        enumerate([texts[0], "", "", "", "", texts[5]])
    )


def test_counters_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        remove_similar_lines(table(spark, []), counters=1000)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        remove_similar_lines(table(spark, []), threshold=80)
