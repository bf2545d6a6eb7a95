"""Test that batches too large to broadcast produce the same history and current rows with minimal shuffling."""

import pytest
from pyspark.sql import functions as F

from offerlake.history import current
from offerlake.history.current import CurrentTable, current_offers
from offerlake.history.merge import merge_history
from offerlake.operators import key_set, skew
from offerlake.schemas import HISTORY, STAGED_OFFERS
from offerlake.sources.tables import read_table
from tests.builders import write_parquet, offer
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
)
from tests.shuffles import find_executed_plan_nodes, sum_shuffle_metric


@pytest.fixture
def landed(spark, tmp_path):
    """Return a helper that writes history and staged rows to Parquet and reads them back as DataFrames."""

    def write_and_read(history_rows, staged_rows):
        write_parquet(tmp_path / "price_history.parquet", history_rows, HISTORY)
        write_parquet(tmp_path / "staged_offers.parquet", staged_rows, STAGED_OFFERS)
        return [
            read_table(spark, str(tmp_path), name)
            for name in ("price_history", "staged_offers")
        ]

    return write_and_read


@pytest.fixture
def every_batch_is_large(setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(key_set, "LISTED_KEYS", 0)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(current, "BROADCAST_ROWS", 0)


def test_merge_shuffles_history_and_batch_once(landed, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    history_rows = [offer(f"MLB{n}") for n in range(300)]
    staged_rows = [
        offer(f"MLB{n}", name="r2", hours=1, line_no=n) for n in range(250, 350)
    ]
    assert sum_shuffle_metric(merge_history(*landed(history_rows, staged_rows))) == len(
        history_rows
    ) + len(staged_rows)


def test_shuffle_merge_matches_broadcast_merge_on_nulls_and_duplicates(landed, setting):
    setting("spark.sql.adaptive.enabled", False)
    null_timestamps = {"inserted_at": None, "last_seen_at": None}
    history_rows = [
        offer("MLB1", hours=2),
        offer("MLB2", **null_timestamps),
        offer("MLB3", **null_timestamps),
        offer(dedupe_key=None),
    ]
    staged_rows = [
        offer("MLB1", seller=None),
        offer("MLB2"),
        offer("MLB4", run_ts=None),
        offer("MLB5", dedupe_key=None),
    ]
    history_df, batch_df = landed(2 * history_rows, 2 * staged_rows)
    broadcast_merge_df = merge_history(history_df, batch_df)
    assert find_executed_plan_nodes(broadcast_merge_df, "BroadcastHashJoin")
    expected = collect_rows(broadcast_merge_df)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(merge_history(history_df, batch_df), expected)
    assert_same_rows(
        merge_history(history_df, batch_df.limit(0)).select(HISTORY.names),
        2 * history_rows,
    )
    assert merge_history(history_df.limit(0), batch_df).count() == len(staged_rows)


def test_refresh_without_auto_broadcast_matches_sql_spec(spark, tables, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(spark, tables, "refresh_current_promotions")


def test_large_batch_refresh_matches_sql_spec(spark, tables, every_batch_is_large):
    assert_matches_sql(spark, tables, "refresh_current_promotions")


def test_current_table_create_materializes_ranked_rows_before_upsert(
    spark, landed, tmp_path, setting
):
    setting("spark.sql.adaptive.enabled", False)
    history_df, _ = landed([offer(price=100), offer(price=90, hours=1)], [])
    table = CurrentTable(spark, str(tmp_path / "current"))
    upsert_metrics = []
    table.upsert = lambda df: upsert_metrics.append(
        (df.count(), sum_shuffle_metric(df))
    )
    table.create(history_df)
    assert upsert_metrics == [(1, 0)]


def test_large_batch_refresh_scans_history_once(
    spark, landed, tmp_path, every_batch_is_large
):
    history_rows = [offer(f"MLB{n % 4}", price=n, hours=n) for n in range(40)]
    history_df, batch_df = landed(history_rows, history_rows[-2:])
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(key):
        rows_read.add(1)
        return key

    instrumented_df = history_df.withColumn(
        "dedupe_key", F.udf(count_row).asNondeterministic()("dedupe_key")
    )
    assert (
        CurrentTable(spark, str(tmp_path / "current"))
        .refresh(instrumented_df, batch_df)
        .count()
        == 2
    )
    assert rows_read.value == len(history_rows)


def test_large_batch_refresh_writes_only_affected_items(
    spark, landed, tmp_path, every_batch_is_large
):
    history_rows = [offer("MLB1"), offer("MLB2"), offer("MLB3"), offer(None)]
    staged_rows = [
        offer("MLB1", 90, hours=1),
        offer("MLB2", hours=1),
        offer("MLB4", seller=None),
        offer(None, 90, hours=1),
    ]
    history_df, batch_df = landed(2 * history_rows, 2 * staged_rows)
    table = CurrentTable(spark, str(tmp_path / "current"))
    merged_df = merge_history(history_df, batch_df)
    table.create(history_df.filter("item_id IS DISTINCT FROM 'MLB3'"))
    assert collect_sorted_tuples(
        table.refresh(merged_df, batch_df), "item_id", "change"
    ) == [("MLB1", "cheaper"), ("MLB4", "new_item")]
    assert_same_rows(
        table.rows(),
        [
            offer(None),
            *collect_rows(current_offers(merged_df).filter("item_id != 'MLB3'")),
        ],
    )
    assert (
        table.refresh(merged_df, batch_df).isEmpty()
        and table.refresh(merged_df, batch_df.limit(0)).isEmpty()
    )
    assert table.manifest.version == 2
