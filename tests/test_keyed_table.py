"""Tests for delta-based upserts, compaction, and data skipping in key lookups."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from offerlake.operators import key_set
from offerlake.schemas import INTEGER, TEXT, optional
from offerlake.sources import keyed
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.snapshots import PAGE_ROWS
from tests.builders import make_df
from tests.compare import collect_sorted_tuples

SCHEMA = StructType(optional(TEXT, "key") + optional(INTEGER, "value"))


def rows(spark, **values):
    return make_df(
        spark,
        [
            {"key": key, "value": value}
            for key, key_values in values.items()
            for value in key_values
        ],
        SCHEMA,
    )


def filled(spark, path: Path, num_rows: int) -> KeyedTable:
    table = KeyedTable(spark, str(path), SCHEMA, "key")
    table.upsert(
        spark.range(num_rows).selectExpr("concat('k', id) AS key", "int(id) AS value")
    )
    return table


def rows_scanned(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def test_upsert_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 2)
    expected, write_counts = {}, []
    for updates in (
        {"a": [1, 2], "b": [3], "c": [4]},
        {"a": [5]},
        {},
        {"a": [8], "b": [6, 7]},
        {"a": [None]},
    ):
        KeyedTable(spark, str(tmp_path), SCHEMA, "key").upsert(rows(spark, **updates))
        expected |= updates
        table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
        assert collect_sorted_tuples(table.rows(), "*") == [
            (key, value) for key, key_values in expected.items() for value in key_values
        ]
        write_counts.append(len(table.manifest.writes["0"]))
    assert write_counts == [1, 2, 2, 3, 1]
    for max_listed_keys in (1, 2):
        monkeypatch.setattr(key_set, "LISTED_KEYS", max_listed_keys)
        assert collect_sorted_tuples(
            table.rows(of=rows(spark, b=[0, 0], z=[0])), "*"
        ) == [("b", 6), ("b", 7)]


def test_small_deltas_are_compacted_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 2)
    table = filled(spark, tmp_path, 200_000)
    table.upsert(rows(spark, k1=[0]).selectExpr("*", "true AS withdrawn"))
    for value in (-1, -2):
        table.upsert(rows(spark, k2=[value]))
    assert len(table.manifest.writes["0"]) == 2
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 200_000 + 3 + 2
    )
    assert collect_sorted_tuples(
        table.rows(of=rows(spark, k1=[0], k2=[0], k3=[0])), "*"
    ) == [("k2", -2), ("k3", 3)]


def test_small_lookup_scans_bounded_rows_regardless_of_table_size(
    spark, tmp_path, setting
):
    tables = [
        filled(spark, tmp_path / str(num_rows), num_rows)
        for num_rows in (50_000, 500_000)
    ]
    setting("spark.sql.adaptive.enabled", False)
    for table in tables:
        matched_df = table.rows(
            of=rows(spark, **{f"k{number}": [0] for number in range(7, 48_000, 4000)})
        )
        assert matched_df.count() == 12
        assert rows_scanned(matched_df) <= 12 * PAGE_ROWS
