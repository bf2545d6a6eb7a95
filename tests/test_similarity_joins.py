"""Test that prefix filtering drops no matching pairs at the set sizes where its behavior changes."""

import random

import pytest
from pyspark.sql import functions as F

from offerlake.operators import skew
from offerlake.schemas import HISTORY, SIGHTINGS
from offerlake.specs import spec_sql
from tests.builders import write_parquet, offer
from tests.compare import assert_matches_sql, run_sql, collect_sorted_tuples


@pytest.fixture(params=[skew.BLOCK_ROWS, 2], ids=["whole", "in blocks"])
def block_rows(request, monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_ROWS", request.param)


def test_block_join_distributes_hot_key_pairs_across_tasks(spark):
    left_df, right_df = (
        spark.range(2000).selectExpr(f"id AS {name}", "id DIV 2000 AS key")
        for name in "ab"
    )
    partition_counts_df = (
        skew.block_join(left_df, right_df, "key", "a", "b")
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [
        count for (count,) in collect_sorted_tuples(partition_counts_df, "count")
    ]
    assert sum(pair_counts) == 2000**2 and max(pair_counts) < 0.35 * sum(pair_counts)


def test_feed_overlap_matches_sql_spec_across_feed_sizes_with_sponsored_and_rare_items(
    spark, tmp_path, block_rows
):
    rng, rows = random.Random(1), []
    for source_index in range(150):
        size = rng.choice([1, 2, 9, 10, 11, 12, 19, 20, 21, 40, 41, 200])
        sponsored_items = [
            item
            for item, probability in enumerate([1.0, 0.9, 0.5, 0.5])
            if rng.random() < probability
        ]
        items = (sponsored_items + rng.sample(range(10, 3000), size))[:size]
        rows += [
            offer(f"MLB{item}", source=f"https://shop.example/{source_index}")
            for item in items
        ]
    input_dir = write_parquet(tmp_path / "offer_sightings.parquet", rows, SIGHTINGS)
    assert any(
        row["overlap"] == 0.05 for row in run_sql(input_dir, spec_sql("feed_overlap"))
    )
    assert_matches_sql(spark, input_dir, "feed_overlap")


def test_title_similarity_join_matches_sql_spec_across_lengths_around_threshold(
    spark, tmp_path, block_rows
):
    rng, rows = random.Random(1), []
    for size in [1, 2, 3, 4, 7, 10, 20, 21, 22, 29, 30, 31, 43, 300]:
        tokens = [f"w{number}" for number in rng.sample(range(400), size)]
        for _ in range(24):
            retained_tokens = rng.sample(tokens, size - rng.randint(0, size // 3))
            added_tokens = [
                f"w{rng.randrange(2000)}"
                for _ in range(rng.choice([0, 0, 1, size // 4]))
            ]
            rows.append(
                offer(
                    f"MLB{rng.choice(['', '-'])}{len(rows)}",
                    title=" ".join(retained_tokens + added_tokens),
                )
            )
    input_dir = write_parquet(tmp_path / "price_history.parquet", rows, HISTORY)
    assert any(
        row["similarity"] == 0.7
        for row in run_sql(input_dir, spec_sql("match_listings_to_catalogue"))
    )
    assert_matches_sql(spark, input_dir, "match_listings_to_catalogue")
