"""Item-level streaming tables and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.money import is_promotion
from offerlake.functions.times import descending_time_key
from offerlake.operators.key_set import KeySet
from offerlake.operators.measures import min_measure
from offerlake.operators.ranking import first_per_group
from offerlake.operators.timeline import hot_key_condition, with_prior_aggregates
from offerlake.pricing.timelines import ITEM_KEY, TIME_ORDER, build_observations
from offerlake.schemas import CARD_ID, LINE_ID, MONEY, SIGHTINGS, STAGED_OFFERS
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.snapshots import SnapshotTable
from offerlake.streaming.job import StreamJob


class CurrentPrices(StreamJob):
    """Tracks each item's latest price. Unlike the history table, it also reflects when a promotion ends."""

    schema = SIGHTINGS

    def table(self) -> KeyedTable:
        schema_ddl = """
            item_id string, price decimal(18,2), original_price decimal(18,2), seller string,
            promotion_type string, on_promotion boolean, first_seen_at timestamp, last_seen_at timestamp,
            lowest_price decimal(18,2)
        """
        return self.keyed_table("items", schema_ddl, "item_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Min and max are unaffected by duplicates and arrival order. The state is one row per item.
        offer = F.struct(
            "price",
            "original_price",
            "seller",
            "promotion_type",
            is_promotion().alias("on_promotion"),
        )
        return (
            stream_df.groupBy(ITEM_KEY)
            .agg(
                F.min_by(
                    offer,
                    F.struct(descending_time_key("collected_at"), "price", *CARD_ID),
                ).alias("latest"),
                F.min("collected_at").alias("first_seen_at"),
                F.max("collected_at").alias("last_seen_at"),
                F.min("price").alias("lowest_price"),
            )
            .select(
                "item_id", "latest.*", "first_seen_at", "last_seen_at", "lowest_price"
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table().upsert(batch_df)


class NewOffers(StreamJob):
    """Emits one announcement per `dedupe_key` not in the history table, using the earliest row to arrive."""

    schema = STAGED_OFFERS

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self.history = history

    def table(self) -> SnapshotTable:
        schema_ddl = """
            dedupe_key string, item_id string, price decimal(18,2), title string, url string,
            discount_percent double, execution_id string, landed_at timestamp
        """
        return self.dated_table(
            "announcements", schema_ddl, "landed_at", sort_by=["dedupe_key"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.table().schema.names, "run_ts", "line_no")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        table, key = self.table(), "dedupe_key"
        existing_keys_df = KeySet(batch_df, key).filter(
            self.history.select(key).union(table.read().select(key))
        )
        earliest_df = first_per_group(
            batch_df, [key], ["landed_at", "run_ts", *LINE_ID]
        )
        table.append(earliest_df.join(existing_keys_df, key, "left_anti"))

    def result(self) -> DataFrame:
        return super().result().drop("landed_at")


class RecordLows(StreamJob):
    """Emits an alert when an item's price is below all its earlier prices, correcting alerts when late rows arrive.

    An observation that is not a record low can never become one, so only record lows need to be stored. The
    table is seeded with each item's lowest historical price, with a null timestamp.
    """

    schema = SIGHTINGS

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self.history = history

    def table(self) -> KeyedTable:
        schema_ddl = "item_id string, collected_at timestamp, price decimal(18,2), previous_low decimal(18,2)"
        return self.keyed_table("records", schema_ddl, "item_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ITEM_KEY, *TIME_ORDER, "price")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        lows_table = self.table()
        existing_df = (
            lows_table.rows(of=batch_df)
            if lows_table.exists()
            else self.history.select(*ITEM_KEY, "price")
        )
        observations_df = build_observations(
            batch_df.unionByName(existing_df, allowMissingColumns=True)
        )
        candidates_df = with_prior_aggregates(
            observations_df,
            ITEM_KEY,
            TIME_ORDER,
            hot_key_condition(batch_df, "item_id"),
            previous_low=min_measure("price"),
        )
        lows_table.upsert(
            candidates_df.filter("previous_low IS NULL OR price < previous_low")
        )

    def result(self) -> DataFrame:
        alerts_df = super().result().filter("previous_low IS NOT NULL")
        return alerts_df.withColumn(
            "saving", (F.col("previous_low") - F.col("price")).cast(MONEY)
        )
