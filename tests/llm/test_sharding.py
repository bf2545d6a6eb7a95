from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offerlake.llm.queries import document_shards
from offerlake.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.compare import collect_rows, table_rows, collect_sorted_tuples
from tests.llm.corpus import get_executed_plan, table


def count_rows_per_shard(rows: list[dict], n_shards: int) -> list[int]:
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert slots_by_shard.keys() <= set(range(n_shards))
    return [len(slots_by_shard[shard]) for shard in range(n_shards)]


def test_shards_sample_data_evenly_without_python_udfs(spark, data_dir):
    sharded_df = document_shards(spark, data_dir)
    rows = collect_rows(sharded_df)
    assert (
        max(count_rows_per_shard(rows, 16)) - min(count_rows_per_shard(rows, 16)) <= 1
    )
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode()) + 1
        for row in table_rows(data_dir, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(sizes.items())
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "ExistingRDD", "NestedLoop")
    )


@pytest.mark.parametrize("slack, capacity", [(0, 200), (0.25, 250)])
def test_clockwise_ring_probing_skips_only_full_shards(spark, slack, capacity):
    ring = build_hash_ring(5, 2)
    hashed_df = spark.range(1000).withColumn(
        "place", F.shiftrightunsigned(F.xxhash64("id"), 1)
    )
    rows = collect_rows(assign_shards(hashed_df, 5, "id", virtual_nodes=2, slack=slack))
    row_counts = count_rows_per_shard(rows, 5)
    assert (
        max(row_counts) == capacity
        and sum(row_counts) == 1000
        and any(row["hops"] for row in rows)
    )
    for row in rows:
        start_index = bisect_left(ring, (row["place"], 0))
        *skipped_shards, final_shard = [
            ring[(start_index + hop) % len(ring)][1] for hop in range(row["hops"] + 1)
        ]
        assert row["shard"] == final_shard and all(
            row_counts[shard] == capacity for shard in skipped_shards
        )


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(n_rows: int, n_shards: int, n_partitions: int) -> dict:
        return dict(
            collect_sorted_tuples(
                assign_shards(spark.range(0, n_rows, 1, n_partitions), n_shards, "id"),
                "id",
                "shard",
            )
        )

    before = get_assignments(50_000, 16, 3)
    assert get_assignments(50_000, 16, 7) == before
    for after, max_moved_fraction in (
        (get_assignments(50_000, 17, 3), 0.12),
        (get_assignments(55_000, 16, 3), 0.04),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_handles_edge_case_rows(spark):
    rows = (
        [(7, "copy", "x", 1)] * 40
        + [(None, None, None, None)] * 20
        + [(1, "", "y", 2), (2, "z" * 10**6, "y", 2)]
    )
    sharded_df = assign_shards(
        table(spark, rows, "doc_id long, text string, shard string, rank int"), 4
    )
    assert sharded_df.columns == ["doc_id", "text", "rank", "shard", "slot", "hops"]
    assert sorted(count_rows_per_shard(collect_rows(sharded_df), 4)) == [15, 15, 16, 16]
    assert collect_sorted_tuples(
        sharded_df.groupBy("rank").count(), "rank", "count"
    ) == [(None, 20), (1, 40), (2, 2)]
    assert assign_shards(table(spark, []), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), 0)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100), 3, "id")
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        stored_df, "id", "shard", "slot"
    ) == collect_sorted_tuples(sharded_df, "id", "shard", "slot")
