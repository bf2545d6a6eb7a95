"""Tests for the history table: storage layout, merges, and recovery from interrupted writes."""

from datetime import datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from offerlake.history.archive import archive_stale
from offerlake.history.changes import change_feed, log_changes
from offerlake.history.current import CurrentTable, current_offers
from offerlake.history.merge import HISTORY_WITH_LINEAGE, merge_history
from offerlake.history.table import HistoryTable
from offerlake.reports.deals import live_deals, publish_deals
from offerlake.reports.validation import validate_recent
from offerlake.schemas import HISTORY, STAGED_OFFERS
from offerlake.sources import keyed
from offerlake.sources.editions import current_edition
from tests import brute_force
from tests.builders import at, make_df, money, offer
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.failures import stopping_before_commit_of


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens a table as a new job would, creating it from rows if any are given."""

    def open_table(*rows, name="history"):
        history = HistoryTable(
            spark,
            str(tmp_path / name),
            "current_promotions" if name == "history" else None,
        )
        if rows:
            history.create(make_df(spark, rows, HISTORY))
        return history

    return open_table


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, rows, STAGED_OFFERS)


def test_files_are_partitioned_by_utc_date_and_sorted_by_key(table, tmp_path):
    table(*[offer(f"MLB{n * 7 % 48}", hours=n) for n in range(48)])
    files = sorted(tmp_path.glob("history/data/*/*/*.parquet"))
    assert [path.parent.name for path in files] == [
        "collected_date=2025-03-01",
        "collected_date=2025-03-02",
    ]
    for path in files:
        keys = pq.ParquetFile(path).read()["dedupe_key"].to_pylist()
        assert len(keys) == 24 and keys == sorted(keys)


def test_create_does_not_overwrite_existing_table(table):
    table(offer("MLB1"))
    assert collect_sorted_tuples(table(offer("MLB2")).rows(), "item_id") == [("MLB1",)]


def test_create_rejects_nulls_in_required_columns(table):
    with pytest.raises(Exception, match="null in required column title"):
        table(offer(title=None))
    assert not table().exists()


def test_recurring_price_updates_existing_row_and_becomes_current(spark, table, batch):
    history = table(offer(price=100, promotion_type="OFERTA DO DIA"))
    history.merge(batch(offer(price=90, name="r2", hours=1)))
    history.merge(
        batch(offer(price=100, original=300, name="r3", hours=2, seller="Nova"))
    )
    assert history.rows().count() == 2
    columns = (
        "price",
        "original_price",
        "seller",
        "promotion_type",
        "inserted_at",
        "last_seen_at",
    )
    assert collect_sorted_tuples(spark.table("current_promotions"), *columns) == [
        (money(100), money(200), "Loja", None, at(), at(2))
    ]


def test_merge_is_order_independent_even_with_tied_timestamps(spark, batch):
    hours_by_run = {"a": 0, "b": 1, "c": 1}
    staged_rows = [
        offer(name=name, hours=hours, seller=name, promotion_type=name)
        for name, hours in hours_by_run.items()
    ]
    for order in permutations(staged_rows):
        rows = []
        for row in order:
            rows = collect_rows(
                merge_history(make_df(spark, rows, HISTORY_WITH_LINEAGE), batch(row))
            )
        assert_same_rows(
            make_df(spark, rows, HISTORY), brute_force.merge_batch([], staged_rows)
        )


def test_small_merge_writes_only_batch_rows(table, batch, tmp_path):
    history_rows = [offer(f"MLB{n}", hours=n % 400) for n in range(3000)]
    staged_rows = [
        offer(f"MLB{n}", name="r2", hours=500, line_no=n) for n in range(0, 57 * 61, 61)
    ]
    history = table(*history_rows)
    assert history.merge(batch(*staged_rows))
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 3000 + 57
    )
    assert history.superseded_folders() == []
    assert_same_rows(table().rows(), brute_force.merge_batch(history_rows, staged_rows))


@pytest.mark.parametrize("max_deltas", [1, keyed.MAX_DELTAS])
def test_late_arriving_runs_move_key_to_earlier_partition(
    table, batch, monkeypatch, max_deltas
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", max_deltas)
    history = table(offer("MLB1", hours=50), offer("MLB2", hours=50))
    for hours in (60, 30, 1):
        history.merge(batch(offer("MLB1", name=f"r{hours}", hours=hours)))
        assert history.rows().count() == 2
    moved_rows = collect_sorted_tuples(
        history.read(["2025-03-01"]), "item_id", "inserted_at", "last_seen_at"
    )
    assert moved_rows == [("MLB1", at(1), at(60))]
    assert collect_sorted_tuples(
        history.read(["2025-03-02", "2025-03-03"]), "item_id"
    ) == [("MLB2",)]
    assert bool(history.superseded_folders()) == (max_deltas == 1)


def test_views_in_other_sessions_reflect_committed_merges(
    spark, table, batch, tmp_path
):
    table(offer("MLB1", hours=30), offer("MLB2", hours=30)).share_view(
        "shared_promotions"
    )
    other_session = spark.newSession()
    other_session.sql((tmp_path / "history" / "current_promotions.sql").read_text())
    table().merge(batch(offer("MLB1", 90, hours=40), offer("MLB2", name="late")))
    table().merge(batch(offer("MLB1", 90, hours=41)))
    with stopping_before_commit_of("history"):
        table().merge(batch(offer("MLB3")))
    for view_name in ("shared_promotions", "current_promotions"):
        assert other_session.table(view_name).columns == HISTORY.names
        assert_same_rows(
            other_session.table(view_name), collect_rows(current_offers(table().rows()))
        )


def test_empty_or_replayed_batch_writes_nothing(table, batch, tmp_path):
    history = table(offer())
    files = set(tmp_path.rglob("*"))
    assert not history.merge(batch())
    assert not history.merge(batch(offer()))
    assert set(tmp_path.rglob("*")) == files


def test_interrupted_merge_preserves_snapshot_and_succeeds_on_retry(table, batch):
    batch_df = batch(offer("MLB1", hours=5), offer("MLB2", hours=5))
    snapshot_df = table(offer("MLB1")).rows()
    with stopping_before_commit_of("history"):
        table().merge(batch_df)
    assert collect_sorted_tuples(table().rows(), "item_id", "last_seen_at") == [
        ("MLB1", at())
    ]
    table().merge(batch_df)
    assert collect_sorted_tuples(table().rows(), "item_id", "last_seen_at") == [
        ("MLB1", at(5)),
        ("MLB2", at(5)),
    ]
    assert collect_sorted_tuples(snapshot_df, "item_id", "last_seen_at") == [
        ("MLB1", at())
    ]


def test_stale_writer_fails_without_overwriting_concurrent_commit(table, batch):
    first_writer = table(offer("MLB1"))
    stale_writer = table()
    first_writer.merge(batch(offer("MLB2")))
    with pytest.raises(FileExistsError):
        stale_writer.merge(batch(offer("MLB3")))
    assert collect_sorted_tuples(table().rows(), "item_id") == [("MLB1",), ("MLB2",)]


def test_windowed_merge_does_not_read_or_write_old_partitions(table, batch, tmp_path):
    history = table(offer("MLB1"), offer("MLB2", hours=240))
    (old_file,) = tmp_path.glob("history/data/*/collected_date=2025-03-01/*.parquet")
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(b"made unreadable for the test")
    batch_df = batch(
        offer("MLB1", name="r2", hours=300), offer("MLB2", name="r2", hours=300)
    )
    for _ in range(2):
        history.merge_recent(batch_df)
    old_file.write_bytes(original_bytes)
    assert collect_sorted_tuples(
        table().rows(), "item_id", "inserted_at", "last_seen_at"
    ) == [
        ("MLB1", at(), at()),
        ("MLB1", at(300), at(300)),
        ("MLB2", at(240), at(300)),
    ]


def test_archiving_recovers_from_failure_between_commits(table):
    table(
        offer("MLB1", 100),
        offer("MLB1", 90, hours=1),
        offer("MLB2", 100, hours=2),
        offer("MLB2", 90, hours=3),
    )
    with stopping_before_commit_of("history"):
        archive_stale(table(), table(name="archive"), at(2))
    archive_stale(table(), table(name="archive"), at(2))
    assert collect_sorted_tuples(table(name="archive").rows(), "item_id", "price") == [
        ("MLB1", money(100))
    ]
    assert table().rows().count() == 3


def test_rerun_preserves_original_change_log(table, batch, tmp_path):
    history = table(offer("MLB1"))
    batch_df = batch(offer("MLB2", hours=1))
    for _ in range(2):
        change_log_df = log_changes(
            change_feed(batch_df, history.rows()), str(tmp_path / "changes")
        )
        history.merge(batch_df)
    assert collect_sorted_tuples(change_log_df, "action") == [("insert",)]


def test_refresh_syncs_current_table_with_history(spark, table, batch, tmp_path):
    history = table(offer("MLB1"), offer("MLB2"), offer("MLB3"))
    current = CurrentTable(spark, str(tmp_path / "current"))
    current.create(history.rows())
    batch_df = batch(
        offer("MLB1", 90, hours=1), offer("MLB2", hours=1), offer("MLB4", hours=1)
    )
    history.merge(batch_df)
    changes_df = current.refresh(history.rows(), batch_df)
    assert collect_sorted_tuples(changes_df, "item_id", "change") == [
        ("MLB1", "cheaper"),
        ("MLB4", "new_item"),
    ]
    assert_same_rows(current.rows(), collect_rows(current_offers(history.rows())))
    assert current.refresh(history.rows(), batch_df).isEmpty()
    assert current.manifest.version == 2


def test_validation_filters_on_first_collection_time_with_inclusive_bound(table):
    history_df = table(
        offer("MLB1", hours=24), offer("MLB2", hours=23, last_seen_at=at(48))
    ).read()
    columns = ("row_count", "passed", "first_collected")
    assert collect_sorted_tuples(validate_recent(history_df, at(48)), *columns) == [
        (1, True, datetime(2025, 3, 1, 21))
    ]
    wider_window_df = validate_recent(history_df, at(48), hours=25, zone="UTC")
    assert collect_sorted_tuples(wider_window_df, *columns) == [
        (2, True, datetime(2025, 3, 1, 23))
    ]
    assert collect_sorted_tuples(validate_recent(history_df, at(49)), *columns) == [
        (0, True, None)
    ]


def test_publish_deals_atomically_replaces_previous_version(spark, tmp_path):
    def publish(category_name):
        history_df = make_df(spark, [offer(category_name=category_name)], HISTORY)
        return publish_deals(live_deals(history_df, at()), str(tmp_path / "deals"))

    def list_published_partitions():
        version_dir = current_edition(spark, str(tmp_path / "deals")).rpartition("/")[2]
        return [path.name for path in tmp_path.glob(f"deals/{version_dir}/list=*")]

    publish("Antiga")
    with stopping_before_commit_of("deals"):
        publish("Incompleta")
    assert list_published_partitions() == ["list=Antiga"]
    assert collect_sorted_tuples(publish("Nova"), "category_name") == [("Nova",)]
    assert list_published_partitions() == ["list=Nova"]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "deals")), "category_name"
    ) == [("Nova",)]
