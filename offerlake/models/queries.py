"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from offerlake.models import fair_price, price_drop, seller_segments
from offerlake.models.categories import classify_items
from offerlake.sources.tables import read_table

FORECAST_TIME = datetime(2025, 3, 22, tzinfo=UTC)
NEW_SINCE = datetime(2025, 2, 8, tzinfo=UTC)


def classify_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's category from its title."""
    return classify_items(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "item_labels"),
    )


def predict_price_drop(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_TIME
) -> DataFrame:
    """Predict the probability that each recently seen item is observed at a lower price within a week."""
    return price_drop.predict_price_drop(
        read_table(spark, data_dir, "offer_sightings"), cutoff
    )


def estimate_fair_price(
    spark: SparkSession, data_dir: str, new_since: datetime = NEW_SINCE
) -> DataFrame:
    """Estimate a fair price for each new item from its title and category."""
    return fair_price.estimate_fair_price(
        read_table(spark, data_dir, "price_history"), new_since
    )


def segment_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments by pricing behaviour."""
    return seller_segments.segment_sellers(read_table(spark, data_dir, "price_history"))
