"""The current row of each item, which holds its most recently seen price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.times import descending_time_key
from offerlake.operators.key_set import KeySet
from offerlake.operators.ranking import first_per_group
from offerlake.operators.skew import BROADCAST_ROWS
from offerlake.schemas import HISTORY
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.scratch import Scratch, materialize

CURRENT_VIEW = "current_promotions"


def _most_recent_first() -> list[Column]:
    # A recurring price reuses its existing row, so only `last_seen_at` identifies the current price.
    return [
        descending_time_key("last_seen_at"),
        descending_time_key("collected_at"),
        F.col("dedupe_key"),
    ]


def current_offers(history: DataFrame) -> DataFrame:
    """Return the most recently seen row for each item. Items never expire."""
    return first_per_group(history, ["item_id"], _most_recent_first())


def current_row_agg(*columns: str) -> Column:
    """Return an aggregate that selects `columns` from an item's current row, for jobs that already group by item."""
    return F.min_by(F.struct(*columns), F.struct(*_most_recent_first()))


def publish_current_view(history: DataFrame, name: str = CURRENT_VIEW) -> DataFrame:
    """Register the current rows as a temporary view and return it."""
    current_offers(history.select(HISTORY.names)).createOrReplaceTempView(name)
    return history.sparkSession.table(name)


class CurrentTable(KeyedTable):
    """A materialized table of current rows, which saves readers from ranking the full history."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY, "item_id")

    def create(self, history: DataFrame) -> None:
        """Populate the table from `history` if it does not exist yet."""
        if not self.exists():
            # Materialize the input because the write scans it twice, first to compute key ranges.
            with Scratch(self.spark) as scratch:
                self.upsert(scratch.keep(current_offers(history)))

    def refresh(self, merged_history: DataFrame, batch: DataFrame) -> DataFrame:
        """Upsert the items affected by a merged batch, and return those whose current key changed."""
        affected_items = KeySet(batch, "item_id")
        if batch.agg(F.approx_count_distinct("item_id")).first()[0] > BROADCAST_ROWS:
            # Filtering on this many items scans the input twice and shuffles all of it, so deduplicate by item first.
            merged_history = materialize(
                current_offers(merged_history.select(HISTORY.names))
            )
        row_struct = F.struct(*HISTORY.names)
        changes = materialize(
            current_offers(affected_items.filter(merged_history, spread=["dedupe_key"]))
            .select("item_id", row_struct.alias("new"))
            .join(
                self.lookup(affected_items).select("item_id", row_struct.alias("old")),
                "item_id",
                "left",
            )
            .filter("new IS DISTINCT FROM old")
            .selectExpr("new.*", "old.dedupe_key AS old_key", "old.price AS old_price")
        )
        self.upsert(changes)
        change_type = (
            F.when(F.col("old_key").isNull(), "new_item")
            .when(F.col("price") < F.col("old_price"), "cheaper")
            .when(F.col("price") > F.col("old_price"), "dearer")
            .otherwise("same_price")
        )
        return (
            changes.filter("dedupe_key IS DISTINCT FROM old_key")
            .select(
                "item_id",
                change_type.alias("change"),
                "old_key",
                "dedupe_key",
                "old_price",
                "price",
                "last_seen_at",
            )
            .withColumnsRenamed({"dedupe_key": "new_key", "price": "new_price"})
        )
