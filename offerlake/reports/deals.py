"""Reports on the largest discounts and price changes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.cards import badge
from offerlake.functions.money import ratio_to_one_decimal
from offerlake.functions.times import timestamp_literal
from offerlake.history.current import current_offers, current_row_agg
from offerlake.operators.ranking import top_k, top_per_group
from offerlake.schemas import MONEY
from offerlake.sources.editions import current_edition, new_edition


def _price_range_aggs() -> list[Column]:
    return [F.min("price").alias("min_price"), F.max("price").alias("max_price")]


def top_discounts(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` current offers with the largest discounts."""
    output_cols = [
        "item_id",
        "title",
        "category_name",
        "original_price",
        "price",
        "discount_percent",
    ]
    discounted = current_offers(history).filter("discount_percent IS NOT NULL")
    return top_k(
        discounted.select(*output_cols, badge().alias("badge")),
        [F.desc("discount_percent"), "item_id"],
        k,
    )


def price_ranges(history: DataFrame) -> DataFrame:
    """Return the distinct price count and price range for each item with more than one recorded price."""
    return (
        history.groupBy("item_id")
        .agg(F.count_distinct("price").alias("distinct_prices"), *_price_range_aggs())
        .filter("distinct_prices > 1")
    )


def top_price_changes(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` items by price spread as a percentage of their maximum price, with their current price."""
    spread_percent = ratio_to_one_decimal(
        (F.col("max_price") - F.col("min_price")) * 100, F.col("max_price")
    )
    changed_items = (
        history.groupBy("item_id")
        .agg(
            *_price_range_aggs(),
            current_row_agg("title", "category_name", "price").alias("current"),
        )
        .filter("min_price < max_price")
        .select(
            "item_id",
            "current.title",
            "current.category_name",
            "min_price",
            "max_price",
            F.col("current.price").alias("current_price"),
            spread_percent.alias("spread_percent"),
        )
    )
    return top_k(changed_items, [F.desc("spread_percent"), "item_id"], k)


def live_deals(history: DataFrame, seen_since: datetime, k: int = 10) -> DataFrame:
    """Return the top `k` discounts per category among items last seen at or after `seen_since`."""
    output_cols = ["item_id", "title", "url", "price", "discount_percent"]
    current_row = current_row_agg(
        *output_cols, "category_name", "original_price", "last_seen_at"
    )
    active_deals = (
        history.groupBy("item_id")
        .agg(F.min("price").alias("lowest_price"), current_row.alias("current"))
        .select("current.*", "lowest_price")
        .filter(
            (F.col("discount_percent") > 0)
            & (F.col("last_seen_at") >= timestamp_literal(seen_since))
        )
    )
    return top_per_group(
        active_deals, ["category_name"], [F.desc("discount_percent"), "item_id"], k
    ).select(
        "category_name",
        "position",
        *output_cols,
        (F.col("original_price") - F.col("price")).cast(MONEY).alias("saving"),
        (F.col("price") == F.col("lowest_price")).alias("lowest_ever"),
    )


def publish_deals(deals: DataFrame, path: str) -> DataFrame:
    """Publish the deals as a new edition partitioned by category, and read it back."""
    spark = deals.sparkSession
    with new_edition(spark, path) as staging_path:
        # Partition by a copy of the column, because partition paths cannot distinguish an empty string from null.
        deals.withColumn("list", F.col("category_name")).write.partitionBy(
            "list"
        ).parquet(staging_path)
    return spark.read.schema(deals.schema).parquet(
        current_edition(spark, path), recursiveFileLookup=True
    )
