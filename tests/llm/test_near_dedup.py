import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from offerlake.llm import joins
from offerlake.llm.near_dedup import (
    BLOCK_WEIGHT,
    drop_near_duplicates,
    near_duplicate_components,
)
from offerlake.llm.sketches import (
    min_sketch_overlap,
    shingle_sets,
    spanning_links,
    union_estimates,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import assert_query_matches_sql, random_words, table, words_of


def brute_force(texts: list[str], shingle_size: int) -> list[tuple]:
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in map(words_of, texts)
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def make_near_duplicate_clusters() -> list[str]:
    """Generate a dense cluster, a sparse cluster, a long chain of overlapping texts, and texts sharing only a prefix."""
    rng = random.Random(0)
    unused_words = iter(random_words(20_000))

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            next(unused_words) if i in positions else word
            for i, word in enumerate(words)
        ]

    dense, sparse, chain, prefix = (
        [next(unused_words) for _ in range(size)] for size in (200, 120, 400, 60)
    )
    texts = [replace_random_words(dense, rng.randrange(2)) for _ in range(120)]
    texts += [replace_random_words(sparse, rng.randrange(1, 5)) for _ in range(80)]
    texts += [chain[start : start + 94] for start in range(0, 300, 10)]
    texts += [
        prefix + [next(unused_words) for _ in range(rng.randrange(3, 30))]
        for _ in range(70)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_query_matches_sql(spark, data_dir):
    assert_query_matches_sql(spark, data_dir, "near_duplicate_documents")


@pytest.mark.parametrize("block_weight", [BLOCK_WEIGHT, 60_000])
def test_components_match_brute_force(spark, monkeypatch, block_weight):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    texts = make_near_duplicate_clusters()
    components_df = near_duplicate_components(
        table(spark, enumerate(texts)), block_weight=block_weight
    )
    assert collect_sorted_tuples(
        components_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(texts, 5)


def test_union_sketch_estimates_jaccard_similarity():
    estimates = []
    for seed in range(100):
        words = random_words(1000, seed)
        left, right = shingle_sets(
            pa.array([" ".join(words[:900]), " ".join(words[100:])]), 1
        )
        [n_shared], [n_sampled] = union_estimates(left[:64], right[None, :64])
        estimates.append(n_shared / n_sampled)
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert min(estimates) * 64 >= min_sketch_overlap(64, Fraction(4, 5), 1e-7) == 33


def test_cluster_yields_only_spanning_tree_edges():
    base = random_words(100)
    shingles = list(
        shingle_sets(
            pa.array([" ".join([*base, word]) for word in random_words(300, seed=1)]), 5
        )
    )
    assert (
        len(list(spanning_links(shingles, np.arange(300), 64, 33, Fraction(4, 5))))
        == 299
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(100_000))
    rows = [
        (1, None),
        (2, " \n"),
        (3, "A  b"),
        (3, "A  b"),
        (4, "a\tB"),
        (None, "a b"),
        (5, "É"),
        (6, "é"),
        (6, "É"),
    ]
    docs = table(
        spark,
        [*rows, (7, long_text), (8, "other start " + long_text), (9, long_text[:5000])],
    ).selectExpr("*", "'x' AS kept")
    assert collect_sorted_tuples(
        near_duplicate_components(docs), "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (None, 1, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 1, 3, True),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (6, 1, 6, True),
        (7, 99_996, 7, True),
        (8, 99_998, 7, False),
        (9, 621, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "x") for doc_id in (None, 1, 2, 3, 5, 6, 7, 9)
    ]
