"""Test that the backfill shuffles each sighting once, handles key skew, and matches `collapse_runs` on promotions."""

import pytest

from offerlake.collection.runs import run_promotions
from offerlake.history.backfill import rebuild_history
from offerlake.history.merge import as_batch, collapse_runs
from offerlake.history.queries import backfill_history
from offerlake.history.table import HistoryTable
from offerlake.operators import timeline
from offerlake.schemas import SIGHTINGS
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
def archive(tmp_path):
    return lambda sightings: write_parquet(
        tmp_path / "offer_sightings.parquet", sightings, SIGHTINGS
    )


@pytest.fixture
def rows_to_store(spark, archive, setting, monkeypatch):
    """Return a function that backfills sightings and captures the DataFrame passed to `HistoryTable.create`."""
    setting("spark.sql.adaptive.enabled", False)
    captured_dfs = []
    monkeypatch.setattr(HistoryTable, "create", lambda _, df: captured_dfs.append(df))

    def capture_backfill_df(sightings):
        backfill_history(spark, archive(sightings))
        return captured_dfs.pop()

    return capture_backfill_df


def test_shuffles_each_sighting_once(rows_to_store):
    sightings = [
        offer(f"MLB{n}", name=f"r{hour}", hours=hour, card_index=n)
        for hour in range(10)
        for n in range(50)
    ]
    assert sum_shuffle_metric(rows_to_store(sightings)) == len(sightings)


def test_deduplicates_hot_key_across_pages_before_shuffle(rows_to_store):
    sightings = [
        offer(name=f"r{hour}", hours=hour, page=page)
        for hour in range(40)
        for page in range(1, 51)
    ]
    assert sum_shuffle_metric(rows_to_store(sightings)) < len(sightings) / 20


def test_collapse_runs_adds_no_sort_before_shuffle(spark, archive, setting):
    setting("spark.sql.adaptive.enabled", False)
    promotions_df = run_promotions(
        read_table(spark, archive([offer()]), "offer_sightings")
    )
    collapsed_df = collapse_runs(as_batch(promotions_df))
    assert (
        len(find_executed_plan_nodes(collapsed_df, "Sort"))
        == len(find_executed_plan_nodes(promotions_df, "Sort")) + 1
    )


def test_hot_key_threshold_does_not_affect_results(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(timeline, "HOT_ROWS", 20)
    assert_matches_sql(spark, awkward_dir, "backfill_history")


@pytest.mark.parametrize("hot_rows", [1, 5, timeline.HOT_ROWS])
def test_rebuild_matches_collapse_runs_on_edge_cases(
    spark, archive, monkeypatch, hot_rows
):
    monkeypatch.setattr(timeline, "HOT_ROWS", hot_rows)
    initially_undiscounted = [
        offer(original=None),
        offer(page=2),
        offer(name="r2", hours=1),
    ]
    null_keys = [
        offer(None, card_index=1),
        offer(marketplace=None, page=3),
        offer("MLB2", marketplace=None, page=4),
    ]
    colliding_keys = [
        offer("b_MLB1", marketplace="a", page=5),
        offer(marketplace="a_b", name="r3", hours=2),
    ]
    null_execution_ids = [offer("MLB3", name=None, title=None)]
    input_dir = archive(
        2 * (initially_undiscounted + null_keys + colliding_keys + null_execution_ids)
    )
    sightings_df = read_table(spark, input_dir, "offer_sightings")
    rebuilt_df = rebuild_history(sightings_df)
    assert_same_rows(
        rebuilt_df, collect_rows(collapse_runs(as_batch(run_promotions(sightings_df))))
    )
    expected = [
        (None, "r1", "r1"),
        ("MLB1", "r2", "r2"),
        ("MLB3", None, None),
        ("b_MLB1", "r1", "r3"),
    ]
    assert (
        collect_sorted_tuples(rebuilt_df, "item_id", "inserted_by", "last_seen_by")
        == expected
    )


def test_promotion_with_null_key_raises_instead_of_being_dropped(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(timeline, "HOT_ROWS", 1)
    with pytest.raises(Exception, match="null in required column"):
        backfill_history(spark, archive([offer(), offer(None, card_index=1)]))
