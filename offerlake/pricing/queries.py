"""Pricing queries over the `offer_sightings` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.pricing import (
    discount_checks,
    indices,
    outliers,
    rivals,
    takeovers,
    timelines,
)
from offerlake.sources.tables import read_table


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_sightings")


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's full price timeline, with one row per contiguous interval at the same price."""
    return timelines.price_spells(_read_sightings(spark, data_dir))


def returning_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earlier prices that an item reverted to after a price change."""
    return timelines.returning_prices(_read_sightings(spark, data_dir))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily price series per item."""
    return timelines.daily_price_bars(_read_sightings(spark, data_dir))


def staged_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each staged promotion to its item's latest observed price in the previous 72 hours."""
    staged_offers = read_table(spark, data_dir, "staged_offers")
    return timelines.staged_price_as_of(staged_offers, _read_sightings(spark, data_dir))


def verify_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each advertised discount against the prices observed in the previous 14 days."""
    return discount_checks.verify_discounts(_read_sightings(spark, data_dir))


def raise_then_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts that only offset a price increase from the previous week."""
    return discount_checks.raise_then_discount(_read_sightings(spark, data_dir))


def rival_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest competitor price in the past day for each seller's quote."""
    return rivals.rival_prices(_read_sightings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings priced above five times, or below a fifth of, their item's median."""
    return outliers.price_outliers(_read_sightings(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per category."""
    return indices.chained_index(_read_sightings(spark, data_dir))


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per category that controls for changes in the item mix."""
    return indices.repeat_sales_index(_read_sightings(spark, data_dir))


def seller_takeover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by the items they take over from other sellers."""
    return takeovers.seller_takeover_rank(_read_sightings(spark, data_dir))
