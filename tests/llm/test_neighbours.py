import math
from collections import defaultdict

import numpy as np
import pytest

from offerlake.llm import projected_search
from offerlake.llm.neighbours import nearest_neighbours
from offerlake.llm.projected_search import ProjectedIndex, chi_square_quantile
from offerlake.llm.queries import similar_embeddings
from tests.compare import collect_rows, table_rows, collect_sorted_tuples
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours_df, vectors: dict[int, list[float]], k: int) -> float:
    """Validate scores, ranks and ordering, then return mean recall@k with every 20th vector as a query."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows_by_query, recalls = defaultdict(list), []
    for row in collect_rows(neighbours_df.sort("rank")):
        rows_by_query[row["query_id"]].append(row)
    assert rows_by_query.keys() == set(ids[ids % 20 == 0])
    for query_id, rows in rows_by_query.items():
        scores = dict(
            zip(ids.tolist(), matrix @ matrix[ids == query_id][0], strict=True)
        )
        del scores[query_id]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["vec_id"]] for row in rows], abs=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        recalls.append(
            len(
                {row["vec_id"] for row in rows}
                & set(sorted(scores, key=scores.get)[-k:])
            )
            / k
        )
    return sum(recalls) / len(recalls)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(2, 0.5) == pytest.approx(2 * math.log(2))
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(10, 0.99) == pytest.approx(23.209, abs=1e-3)


def test_recall_on_sample_data(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in table_rows(data_dir, "embeddings")
        if row["embedding"]
    }
    assert recall(similar_embeddings(spark, data_dir), vectors, 20) >= 0.95


def test_recall_across_many_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.standard_normal((3000, 16)) * rng.uniform(0.2, 3, (3000, 1))).tolist()
        )
    )
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=10, block_numbers=2000
    )
    assert recall(neighbours_df, vectors, 10) >= 0.95


def test_search_prunes_most_comparisons_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    comparison_counts = []
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 100, axis=0
    ) + 0.03 * rng.standard_normal((20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    original_squared_distances = projected_search._squared_distances

    def spy_squared_distances(left, right):
        comparison_counts.append(len(left) * len(right))
        return original_squared_distances(left, right)

    monkeypatch.setattr(projected_search, "_squared_distances", spy_squared_distances)
    actual = ProjectedIndex(vectors, 10, 10, 0.97, 0).search(vectors[::100])
    expected = np.argsort(vectors[::100] @ vectors.T)[:, -10:]
    assert (
        np.mean(
            [
                np.isin(exact, approx).mean()
                for exact, approx in zip(expected, actual, strict=True)
            ]
        )
        >= 0.95
    )
    assert sum(comparison_counts) < 0.1 * 200 * 20_000


def test_breaks_ties_by_lowest_id_among_many_duplicates(spark):
    vectors_df = table(
        spark, [(vec_id, [0.1, 0.7]) for vec_id in range(3000)], VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id IN (1, 2999)"), vectors_df, k=3, block_numbers=2000
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(neighbours_df, "query_id", "rank", "vec_id")
    ] == [0, 2, 3, 0, 1, 2]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    ).selectExpr("*", "1 AS score")
    assert collect_sorted_tuples(
        nearest_neighbours(vectors_df, vectors_df),
        "query_id",
        "rank",
        "vec_id",
        "score",
    ) == [
        (1, 1, 2, 2),
        (1, 2, 3, -1),
        (2, 1, 1, 2),
        (2, 2, 3, -2),
        (3, 1, 1, -1),
        (3, 2, 2, -2),
    ]
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        nearest_neighbours(empty_df, vectors_df).count()
        == nearest_neighbours(vectors_df, empty_df).count()
        == 0
    )
