"""The stored price history."""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from offerlake.functions.times import WEEK
from offerlake.history import recent_window
from offerlake.history.current import CURRENT_VIEW, publish_current_view
from offerlake.history.merge import HISTORY_WITH_LINEAGE, merge_delta, with_run_lineage
from offerlake.operators.key_set import KeySet
from offerlake.schemas import HISTORY
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.scratch import Scratch
from offerlake.sources.snapshots import Writes, by_utc_date
from offerlake.sources.tables import read_table, enforce_not_null

VIEW_FILE = f"{CURRENT_VIEW}.sql"


class HistoryTable(KeyedTable):
    """The history table, partitioned by UTC collection date with each file sorted by key.

    The temporary view named by `view` exposes the current rows and is refreshed on every commit through this
    object. Other sessions get the same rows from `share_view`, or by running the table's `current_promotions.sql`.
    """

    def __init__(self, spark: SparkSession, path: str, view: str | None = CURRENT_VIEW):
        partitioning = by_utc_date("collected_at", "collected_date")
        super().__init__(spark, path, HISTORY_WITH_LINEAGE, "dedupe_key", partitioning)
        self.view = view

    def rows(self, of: DataFrame | None = None) -> DataFrame:
        return super().rows(of).select(HISTORY.names)

    def create(self, history: DataFrame | None = None) -> bool:
        """Create the table, either empty or from `history`. An existing table is left unchanged."""
        if self.exists():
            self._publish_view()
            return False
        self.append(None if history is None else with_run_lineage(history))
        return True

    def merge(self, batch: DataFrame, existing: DataFrame | None = None) -> bool:
        """Upsert a batch and return whether the table changed. An empty or replayed batch writes nothing.

        Only new or changed rows are written. Pass `existing` to skip the lookup if `known_rows` has
        already been fetched for this batch.
        """
        return self.upsert(
            merge_delta(self.known_rows(batch) if existing is None else existing, batch)
        )

    def known_rows(self, batch: DataFrame) -> DataFrame:
        """Look up the existing rows for a batch's keys, including their run lineage columns."""
        return self.lookup(KeySet(batch, self.key))

    def merge_recent(self, batch: DataFrame, lookback: timedelta = WEEK) -> None:
        """Upsert a batch, matching only rows collected within `lookback` of each run.

        Older partitions are neither read nor written. This can produce duplicate keys, so do not mix this
        method with the full `merge` on the same table.
        """
        recent = self.read(self.dates_since(batch, "run_ts", lookback))
        with Scratch(self.spark) as scratch:
            updates, inserts = recent_window.merge_recent(
                recent, batch, lookback, scratch
            )
            self.replace(
                updates, updates.unionByName(inserts), recent_window.VERSION_ID
            )

    def share_view(self, name: str = CURRENT_VIEW) -> None:
        """Register the current rows as a permanent catalog view that automatically reflects later merges.

        Spark infers the view's column types from the data files, so the table must not be empty.
        """
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self._current_rows_sql()}")

    def _current_rows_sql(self) -> str:
        window_spec = "PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key"
        ranked_sql = f"SELECT *, row_number() OVER ({window_spec}) AS recency FROM ({self.as_sql()})"
        return (
            f"SELECT {', '.join(HISTORY.names)}\nFROM ({ranked_sql})\nWHERE recency = 1"
        )

    def _write(self, df: DataFrame, id_prefix: str = "w") -> Writes:
        return super()._write(enforce_not_null(df, HISTORY), id_prefix)

    def _commit(self, retained: Writes, added: Writes, batch_id: int = -1) -> bool:
        changed = super()._commit(retained, added, batch_id)
        if not self._folder.exists(VIEW_FILE):
            statement = f"CREATE OR REPLACE TEMPORARY VIEW {CURRENT_VIEW} AS\n{self._current_rows_sql()};\n"
            self._folder.publish_text(VIEW_FILE, statement, f"_{uuid4().hex}")
        self._publish_view()
        return changed

    def _publish_view(self) -> None:
        if self.view:
            publish_current_view(self.read(), self.view)


def create_working_copy(spark: SparkSession, data_dir: str) -> HistoryTable:
    """Copy `price_history` into a history table in a new scratch directory, leaving the source unchanged."""
    history = HistoryTable(spark, Scratch(spark).path("history"))
    history.create(read_table(spark, data_dir, "price_history"))
    return history
