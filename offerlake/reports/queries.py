"""Report queries over the `price_history` table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from offerlake.functions.times import DAY, WEEK
from offerlake.reports import deals, sellers, survival, validation, volumes
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table

# Default as-of timestamp for reports.
REPORT_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def validate_last_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize rows first collected in the last 24 hours and check that all are discounted."""
    return validation.validate_recent(_read_history(spark, data_dir), as_of, hours=24)


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotion counts and discount statistics per category."""
    return volumes.category_report(_read_history(spark, data_dir))


def promotion_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion count and mean discount per promotion badge."""
    return volumes.promotion_type_report(_read_history(spark, data_dir))


def category_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows per category and promotion badge."""
    return volumes.category_type_report(_read_history(spark, data_dir))


def discount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals for every combination of category, badge and day."""
    return volumes.discount_cube(_read_history(spark, data_dir))


def top_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten biggest discounts on offer now."""
    return deals.top_discounts(_read_history(spark, data_dir))


def top_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items with the largest relative price spread."""
    return deals.top_price_changes(_read_history(spark, data_dir))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum price of each item with more than one recorded price."""
    return deals.price_ranges(_read_history(spark, data_dir))


def live_deals_by_category(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Publish and return each category's top ten discounts seen in the last three days."""
    top_deals = deals.live_deals(
        _read_history(spark, data_dir), seen_since=as_of - 3 * DAY
    )
    return deals.publish_deals(top_deals, Scratch(spark).path("deals"))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sellers with the most current promotions."""
    return sellers.top_sellers(_read_history(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller concentration of each category's current offers."""
    return sellers.seller_concentration(_read_history(spark, data_dir))


def promotion_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return price survival curves per badge, treating prices not seen for over a week as ended."""
    return survival.promotion_survival(
        _read_history(spark, data_dir), ended_before=as_of - WEEK
    )
