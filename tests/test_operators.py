"""Test that skew-resistant operators match their naive equivalents and distribute hot keys across partitions."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerlake.functions.times import HOUR
from offerlake.operators import skew
from offerlake.operators.components import connected_components
from offerlake.operators.measures import latest, min_measure, row_count, total
from offerlake.operators.timeline import (
    hot_key_condition,
    with_prior_aggregates,
    trailing_range,
)
from offerlake.operators.walks import pagerank
from offerlake.sources.scratch import Scratch, materialize, shared_root
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events two minutes apart, with half of the rows on key 0."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, pmod(hash(id), 200)) AS key",
        "timestamp_seconds(1740787200 + id * 120) AS time",
        "nullif(pmod(hash(id, 1), 500), 7) AS value",
    )


@pytest.fixture
def largest_share(setting):
    """Disable auto-broadcast and AQE coalescing; return a helper giving the largest partition's share of NUM_ROWS."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    return (
        lambda df: max(
            collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count(), "count")
        )[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize("hot", ["true", "key = 0"])
def test_prior_aggregates_match_window_and_reduce_skew(events, largest_share, hot):
    ordered_window = Window.partitionBy("key").orderBy("time")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.withColumns(
        {
            "last": F.lag("id").over(ordered_window),
            "low": F.min("value").over(preceding_window),
            "sum": F.sum("value").over(preceding_window),
        }
    )
    measures = {
        "last": latest("time", "id"),
        "low": min_measure("value"),
        "sum": total("value"),
    }
    actual_df = with_prior_aggregates(
        events, ["key"], ["time"], F.expr(hot), **measures
    )
    assert_same_rows(
        actual_df.withColumn("last", F.col("last.id")), collect_rows(expected_df)
    )
    assert (
        largest_share(actual_df.filter("low >= 0"))
        < 0.25
        < largest_share(expected_df.filter("low >= 0"))
    )


def test_hot_key_condition_matches_only_skewed_key(events):
    string_key_df = events.withColumn("key", F.col("key").cast("string"))
    assert collect_sorted_tuples(
        string_key_df.filter(hot_key_condition(string_key_df, "key"))
        .select("key")
        .distinct(),
        "key",
    ) == [("0",)]


@pytest.mark.parametrize("hot", ["true", "key = 0"])
def test_trailing_range_matches_window_and_reduces_skew(events, largest_share, hot):
    trailing_window = (
        Window.partitionBy("key")
        .orderBy(F.unix_seconds("time"))
        .rangeBetween(-5 * 3600, -1)
    )
    expected_df = events.withColumns(
        {
            "prior_low": F.min("value").over(trailing_window),
            "prior_high": F.max("value").over(trailing_window),
        }
    )
    actual_df = trailing_range(events, ["key"], "time", "value", 5 * HOUR, F.expr(hot))
    assert_same_rows(actual_df, collect_rows(expected_df))
    assert largest_share(actual_df.filter("prior_low >= 0")) < 0.25
    with pytest.raises(ValueError, match="whole number of hours"):
        trailing_range(events, ["key"], "time", "value", 2.5 * HOUR, F.expr(hot))


def test_group_aggregates_match_window_and_reduce_skew(
    events, largest_share, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEYS", 3)
    expected = collect_rows(
        events.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    )
    salted_df = skew.with_group_aggregates(events, ["key"], ["id"], n=row_count())
    unsalted_df = skew.with_group_aggregates_unsalted(
        events.repartition(8), ["key"], n=row_count()
    )
    for df in (salted_df, unsalted_df):
        assert_same_rows(df, expected)
        assert largest_share(df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, events, largest_share, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    lookup_df = spark.range(120).selectExpr("IF(id < 100, id, 1) AS key", "id AS label")
    joined_df = skew.lookup_join(events, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, collect_rows(events.join(lookup_df, "key", how)))
    assert largest_share(joined_df) < 0.25


@pytest.mark.parametrize("block_edges", [10_000, 25])
def test_connected_components_on_long_chains_and_hubs(spark, block_edges):
    nodes = [f"n{number}" for number in random.Random(1).sample(range(10_000), 400)]
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair),
    ]
    with Scratch(spark) as scratch:
        roots_df = connected_components(
            spark.createDataFrame(edges, "a string, b string"), scratch, block_edges
        )
        expected = [
            (node, min(component))
            for component in (chain, star, pair)
            for node in component
            if node != min(component)
        ]
        assert collect_sorted_tuples(roots_df, "node", "root") == sorted(expected)


def test_pagerank_matches_reference_with_hub_split_across_blocks(spark):
    randrange = random.Random(1).randrange
    weights = {
        (f"n{randrange(30)}", f"n{randrange(40)}"): randrange(1, 5) for _ in range(60)
    }
    weights |= {("n0", f"n{number}"): 1 for number in range(1, 40)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = materialize(
        spark.createDataFrame(rows, "source string, target string, weight long")
    )
    scores = dict(
        collect_sorted_tuples(
            pagerank(edges_df, damping=0.4, tolerance=1e-6, block_edges=16),
            "node",
            "score",
        )
    )
    expected = brute_force.pagerank(weights, damping=0.4)
    assert scores.keys() == expected.keys()
    assert sum(abs(scores[node] - expected[node]) for node in expected) < 2e-6


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_session_stub(master, checkpoint_dir=None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        shared_root(make_session_stub("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(make_session_stub("yarn"))
