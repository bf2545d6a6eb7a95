"""Streaming aggregations over tumbling, sliding and session windows of collection time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.functions.money import (
    hundredths,
    is_promotion,
    percent_below,
    ratio_to_one_decimal,
)
from offerlake.functions.times import (
    DAY,
    HOUR,
    hour_start,
    to_micros,
    micros_between,
    period_number,
)
from offerlake.schemas import CARD_ID, LINE_ID, SIGHTINGS, STAGED_OFFERS
from offerlake.sources.snapshots import SnapshotTable
from offerlake.streaming.job import DeduplicatingJob


class HourlyCategoryStats(DeduplicatingJob):
    """Aggregate offer volume and discount depth per category and UTC hour."""

    schema = SIGHTINGS
    row_id = CARD_ID
    columns = ["collected_at", "category", "price", "original_price", "promotion_type"]

    def table(self) -> SnapshotTable:
        columns = """
            category string, hour_start timestamp, sightings bigint, promotions bigint, badged bigint,
            lowest_price decimal(18,2), discount_sum double
        """
        return self.dated_table("hours", columns, "hour_start")

    def count(self, new_df: DataFrame, table: SnapshotTable, batch_id: int) -> None:
        increments_df = new_df.select(
            "category",
            hour_start("collected_at").alias("hour_start"),
            F.lit(1).alias("sightings"),
            is_promotion().cast("int").alias("promotions"),
            F.isnotnull("promotion_type").cast("int").alias("badged"),
            F.col("price").alias("lowest_price"),
            F.when(is_promotion(), percent_below("price", "original_price")).alias(
                "discount_sum"
            ),
        )
        affected_days = table.partitions_of(increments_df)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("sightings", "promotions", "badged", "discount_sum")
        ]
        hourly_df = (
            increments_df.unionByName(
                table.read(affected_days).select(increments_df.columns)
            )
            .groupBy("category", "hour_start")
            .agg(*sum_exprs, F.min("lowest_price").alias("lowest_price"))
        )
        table.overwrite(affected_days, hourly_df, batch_id)

    def result(self) -> DataFrame:
        mean_discount = F.try_divide("discount_sum", "promotions")
        return (
            super()
            .result()
            .withColumn("mean_discount", mean_discount)
            .drop("discount_sum")
        )


class RollingValidation(DeduplicatingJob):
    """Check the integrity of staged offers over 24-hour windows with a one-hour slide."""

    schema = STAGED_OFFERS
    row_id = LINE_ID
    columns = ["collected_at", "discount_percent"]

    def table(self) -> SnapshotTable:
        columns = """
            window_start timestamp, window_end timestamp, row_count bigint, runs bigint, discounted bigint,
            passed boolean, mean_discount double
        """
        return self.dated_table("windows", columns, "window_start")

    def count(self, new_df: DataFrame, table: SnapshotTable, batch_id: int) -> None:
        # Distinct run counts are not additive, so recompute the windows around the new rows. These windows
        # start on the same day as those rows or the day before, and extend into the following day.
        ledger = self.ledger()
        start_days = _with_adjacent_days(ledger.partitions_of(new_df), -DAY)
        combined_df = new_df.unionByName(
            ledger.read(_with_adjacent_days(start_days, DAY)).select(new_df.columns)
        )
        # Pre-aggregate by hour so that only the hourly rows are replicated across their 24 windows.
        windows_df = (
            combined_df.groupBy(
                hour_start("collected_at").alias("hour"), "execution_id"
            )
            .agg(
                F.count("*").alias("rows"),
                F.count_if(F.col("discount_percent") > 0).alias("discounted"),
                F.count("discount_percent").alias("rated"),
                F.sum(hundredths()).alias("hundredths"),
            )
            .groupBy(F.window("hour", "24 hours", "1 hour"))
            .agg(
                F.sum("rows").alias("row_count"),
                F.count_distinct("execution_id").alias("runs"),
                F.sum("discounted").alias("discounted"),
                ratio_to_one_decimal(F.sum("hundredths"), F.sum("rated") * 100).alias(
                    "mean_discount"
                ),
            )
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
            .withColumn("passed", F.col("discounted") == F.col("row_count"))
        )
        table.overwrite(
            start_days,
            windows_df.filter(table.partitioning.value.cast("string").isin(start_days)),
            batch_id,
        )


class BadgeSessions(DeduplicatingJob):
    """Sessionize sightings by item and badge to measure badge duration. Inactivity longer than `gap` ends a session."""

    schema = SIGHTINGS
    row_id = CARD_ID
    columns = ["collected_at", "item_id", "promotion_type", "price"]

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = 12 * HOUR):
        super().__init__(spark, path)
        self.gap = gap

    def table(self) -> SnapshotTable:
        columns = """
            item_id string, promotion_type string, started_at timestamp, last_seen_at timestamp,
            sightings bigint, lowest_price decimal(18,2)
        """
        return self.dated_table("sessions", columns, "last_seen_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df).filter("promotion_type IS NOT NULL")

    def count(self, new_df: DataFrame, table: SnapshotTable, batch_id: int) -> None:
        key_cols = ["item_id", "promotion_type"]
        session_aggs = [
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("sightings").alias("sightings"),
            F.min("lowest_price").alias("lowest_price"),
        ]
        # Sightings in the same gap-sized time bucket always belong to one session. Pre-aggregating them
        # leaves at most a few rows per item and day for the window functions below.
        event_time = F.col("collected_at")
        initial_cols = {
            "started_at": event_time,
            "last_seen_at": event_time,
            "sightings": F.lit(1),
            "lowest_price": F.col("price"),
        }
        partial_sessions_df = (
            new_df.withColumns(initial_cols)
            .groupBy(*key_cols, period_number("started_at", self.gap))
            .agg(*session_aggs)
            .select(table.schema.names)
        )
        # Only sessions that ended at most `gap` before the earliest new row can be extended or merged.
        affected_days = table.dates_since(new_df, "collected_at", self.gap)
        window_spec = Window.partitionBy(key_cols).orderBy("started_at", "last_seen_at")
        max_previous_end = F.max("last_seen_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = (
            partial_sessions_df.unionByName(
                table.read(affected_days).select(partial_sessions_df.columns)
            )
            .withColumn(
                "opens",
                micros_between(max_previous_end, "started_at") > to_micros(self.gap),
            )
            .withColumn("session", F.count_if("opens").over(window_spec))
            .groupBy(*key_cols, "session")
            .agg(*session_aggs)
        )
        table.overwrite(affected_days, sessions_df, batch_id)


def _with_adjacent_days(days: set[str], offset: timedelta) -> set[str]:
    return days | {str(date.fromisoformat(day) + offset) for day in days}
