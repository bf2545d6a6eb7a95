"""Run the main ingestion job on a schedule."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.history.merge import as_batch
from offerlake.history.table import HistoryTable
from offerlake.plans.collect import CollectSettings, collect, summarize_runs
from offerlake.plans.run_reports import TIMED_SUMMARY
from offerlake.schemas import PAGES
from offerlake.sources.scratch import Scratch
from offerlake.sources.snapshots import SnapshotTable, by_utc_date
from offerlake.streaming.job import StreamJob

# An hourly run needs only the first pages of each source.
SCHEDULE_SETTINGS = CollectSettings(max_pages=2)


class ScheduledIngest(StreamJob):
    """Merges each newly landed run of pages into the history table and records one summary per run.

    Pagination and deduplication need all of a run's pages, so a run must land atomically, ideally as one file.
    The history table is the only state: the merge itself handles late and duplicate runs.
    """

    schema = PAGES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history_path: str,
        categories: DataFrame,
        settings: CollectSettings = SCHEDULE_SETTINGS,
    ):
        super().__init__(spark, path)
        self.history_path = history_path
        self.categories = categories
        self.settings = settings

    def table(self) -> HistoryTable:
        return HistoryTable(self.spark, self.history_path, view=None)

    def summaries(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.path}/summaries", TIMED_SUMMARY, by_utc_date("run_ts")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        history_table = self.table()
        summary_table = self.summaries()
        history_table.create()
        with Scratch(self.spark) as scratch:
            collection = collect(batch_df, self.categories, self.settings, scratch)
            # Write summaries first: after the merge, a replay could no longer tell which rows it inserted.
            existing_df = history_table.known_rows(collection.promotions)
            summary_df = scratch.keep(summarize_runs(collection, existing_df))
            summary_table.append(summary_table.absent(summary_df, ["execution_id"]))
            history_table.merge(as_batch(collection.promotions), existing_df)
