from itertools import accumulate

from pyspark.sql import functions as F

from offerlake.llm import joins
from offerlake.llm.joins import broadcast_if_small, salted_join
from offerlake.llm.ordering import with_row_index, with_running_total
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import get_executed_plan


def test_salted_join_spreads_hot_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS key")
    joined_df = salted_join(
        skewed_df,
        spark.range(-1, 10).selectExpr("id AS key", "id * 2 AS value"),
        ["key"],
        ["id"],
        "left",
    )
    assert (joined_df.count(), joined_df.filter("value = key * 2").count()) == (
        90_000,
        60_004,
    )
    assert (
        max(
            collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]
        < 25_000
    )


def test_broadcasts_only_within_size_threshold(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for row_count, expect_broadcast in ((10, True), (11, False)):
        plan = get_executed_plan(
            spark.range(100).join(broadcast_if_small(spark.range(row_count), 100), "id")
        )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_row_index_and_running_total_span_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).selectExpr("(id * 7) % 500 AS key")
    assert collect_sorted_tuples(with_row_index(df, ["key"], "n"), "key", "n") == list(
        enumerate(range(500))
    )
    expected = list(enumerate(accumulate(range(499), initial=0)))
    assert (
        collect_sorted_tuples(
            with_running_total(df, ["key"], "key", "before"), "key", "before"
        )
        == expected
    )
