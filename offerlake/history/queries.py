"""History maintenance queries over a directory of tables. All writes go to a new scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.history import audit, changes, merge
from offerlake.history.archive import archive_stale
from offerlake.history.backfill import rebuild_history
from offerlake.history.current import CurrentTable, publish_current_view
from offerlake.history.recent_window import assign_version_numbers
from offerlake.history.table import HistoryTable, create_working_copy
from offerlake.schemas import HISTORY, LINE_ID, OFFER
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table

UNSEEN_SINCE = datetime(2025, 1, 30, tzinfo=UTC)


def _read_staged_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "staged_offers"), read_table(
        spark, data_dir, "price_history"
    )


def create_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table, repeat the creation as a later job would, and return it in its storage layout."""
    reopened = HistoryTable(spark, create_working_copy(spark, data_dir).path)
    reopened.create()
    return reopened.read().select(*HISTORY.names, "collected_date")


def current_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently seen row for each item, published as the `current_promotions` view."""
    return publish_current_view(read_table(spark, data_dir, "price_history"))


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged offers to the one row per run and key that the merge uses."""
    columns = [
        *LINE_ID,
        "run_ts",
        *(name for name in OFFER.names if name != "execution_id"),
    ]
    return merge.dedupe_latest(read_table(spark, data_dir, "staged_offers")).select(
        columns
    )


def count_known_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing and new offers in each staged run."""
    return merge.count_known_offers(*_read_staged_and_history(spark, data_dir))


def frozen_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-write-wins history values that differ from the latest run's values at the same price."""
    return changes.frozen_column_drift(*_read_staged_and_history(spark, data_dir))


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged runs into the stored history, then replay them to verify idempotency."""
    history = create_working_copy(spark, data_dir)
    batch = read_table(spark, data_dir, "staged_offers")
    history.merge(batch)
    if history.merge(batch):
        raise RuntimeError("merging the same batches again changed the history")
    return history.rows()


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new history using only the archived sightings."""
    sightings = read_table(spark, data_dir, "offer_sightings")
    history = HistoryTable(spark, Scratch(spark).path("history"))
    history.create(rebuild_history(sightings))
    return history.rows()


def merge_recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged runs into the stored history, matching only rows collected within a one-week lookback."""
    history = create_working_copy(spark, data_dir)
    history.merge_recent(read_table(spark, data_dir, "staged_offers"))
    return assign_version_numbers(history.read()).select(*HISTORY.names, "version")


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change feed for each staged run and history key."""
    feed = changes.change_feed(*_read_staged_and_history(spark, data_dir))
    return changes.log_changes(feed, Scratch(spark).path("changes"))


def refresh_current_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose row in the current table changes when the staged runs are merged."""
    batch, history = _read_staged_and_history(spark, data_dir)
    current = CurrentTable(spark, Scratch(spark).path("current"))
    current.create(history)
    return current.refresh(merge.merge_history(history, batch), batch)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the history's integrity constraints."""
    return audit.audit_history(read_table(spark, data_dir, "price_history"))


def confirm_current_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which current promotions are confirmed by later sightings and which have ended."""
    history = read_table(spark, data_dir, "price_history")
    sightings = read_table(spark, data_dir, "offer_sightings")
    return audit.confirm_current_promotions(history, sightings)


def archive_stale_history(
    spark: SparkSession, data_dir: str, unseen_since: datetime = UNSEEN_SINCE
) -> DataFrame:
    """Archive stale prices and return both live and archived rows, labeled by `store`."""
    history = create_working_copy(spark, data_dir)
    archive = HistoryTable(spark, Scratch(spark).path("archive"), view=None)
    archive_stale(history, archive, unseen_since)
    live = history.rows().withColumn("store", F.lit("live"))
    return live.unionByName(archive.rows().withColumn("store", F.lit("archive")))
