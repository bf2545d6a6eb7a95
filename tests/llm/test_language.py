import math
import re
from collections import Counter, defaultdict

import pytest

from offerlake.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from offerlake.llm.queries import document_languages
from tests.compare import collect_rows, table_rows, collect_sorted_tuples
from tests.llm.corpus import random_words, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic training sentences.
TRAINING_ROWS = [
    (1, "The weather is nothing without the singing, and the evening is long.", "en"),
    (2, "Die Zeitung ist nicht schön, und die Übung ist schlecht in der Nacht.", "de"),
    (3, "Le bateau n'est pas beau, et le château est très vieux in situ.", "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (4, None, "en"),
        (5, "", "xx"),
        (6, "zzz zzz", None),
        TRAINING_ROWS[0],
    ]
    return fit_language_model(
        table(spark, TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA)
    )


def features(word: str, length: int) -> list[str]:
    grams = [
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    ]
    return [gram for gram in grams if gram != " "] if length else [word]


def brute_force(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, sample, language in TRAINING_ROWS:
        for word in re.findall(r"[^\W\d_]+", sample.lower()):
            for length in range(6):
                counts[language, length].update(features(word, length))
    scores = dict.fromkeys(["de", "en", "fr"], 0.0)
    n_known = 0
    words = re.findall(r"[^\W\d_]+", text.lower())
    for word in words:
        for length in (0, 5, 4, 3, 2, 1):
            if seen := [
                gram
                for gram in features(word, length)
                if any(counts[lang, length][gram] for lang in scores)
            ]:
                for lang in scores:
                    freqs = counts[lang, length]
                    scores[lang] += sum(
                        math.log(freqs[gram] / freqs.total() or 1e-8) for gram in seen
                    ) / len(seen)
                n_known += 1
                break
    best = max(scores, key=scores.get)
    return best, n_known / len(words) / sum(
        math.exp((score - scores[best]) / len(words)) for score in scores.values()
    )


def test_scores_match_python_reference(spark, model):
    texts = [
        "the evening",
        "Leitung schlicht",
        "gâteau",
        "walking",
        "in",
        "q v",
        "漢字",
        "THE 漢字 und, 42 beau-ist",
    ]
    for row in collect_rows(identify_languages(table(spark, enumerate(texts)), model)):
        language, score = brute_force(row["text"])
        assert (row["lang_pred"], row["score"]) == (
            language,
            pytest.approx(score, abs=1e-5),
        ), row["text"]


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in table_rows(data_dir, "documents")
        if row["text"] and row["lang"]
    }
    rows = collect_rows(document_languages(spark, data_dir))
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.97 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_training_sample_respects_limits_and_retains_rare_languages(spark):
    docs = table(
        spark,
        [(0, word, "many") for word in random_words(200)] + [(1, "seldom", "few")],
        LABELLED_SCHEMA,
    )
    for limits, expected_words in (
        ({"max_documents": 20}, 20),
        ({"max_bytes": 140}, 10),
    ):
        word_counts_df = (
            fit_language_model(docs, **limits)
            .filter("gram_length = 0")
            .groupBy("lang")
            .count()
        )
        assert collect_sorted_tuples(word_counts_df, "lang", "count") == [
            ("few", 1),
            ("many", expected_words),
        ]


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = "the evening " * 200_000 + "die Nacht " * 600_000
    rows = [
        (None, None, 1),
        (2, "", 2),
        (3, "12 ?!", 3),
        (4, "漢字", 4),
        (5, mixed_language_text, 5),
        (6, "le", 6),
        (6, "le", 6),
    ]
    docs = table(spark, rows, "doc_id long, text string, score int")
    predictions_df = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score) AS score"
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        (None, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "de", 0),
        (5, "de", 1),
        (6, "fr", 1),
        (6, "fr", 1),
    ]
    assert collect_sorted_tuples(filter_identified_documents(docs, model), "score") == [
        (5,),
        (6,),
        (6,),
    ]
    assert collect_sorted_tuples(
        filter_identified_documents(docs, model, languages=["de"]), "score"
    ) == [(5,)]
    assert identify_languages(table(spark, []), model).count() == 0


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(table(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
