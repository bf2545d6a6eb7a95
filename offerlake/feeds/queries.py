"""Entry points that run the feed analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.feeds import budget, mixing, overlap, turnover
from offerlake.feeds.union import union_sources
from offerlake.schemas import OFFER
from offerlake.sources.tables import read_table


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sightings, staged offers and price history, in that order of precedence."""
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("offer_sightings", "staged_offers", "price_history")
    ]
    return union_sources(feeds).select("feed_index", *OFFER.names, "run_ts", "shadowed")


def page_depth_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages fetched and promotions found per category and `max_pages` setting."""
    return budget.page_depth_value(read_table(spark, data_dir, "offer_sightings"))


def select_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten sources to maximize coverage of promoted items."""
    return budget.select_feeds(read_table(spark, data_dir, "offer_sightings"))


def feed_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit to a source with the previous visit."""
    return turnover.feed_turnover(read_table(spark, data_dir, "offer_sightings"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source pairs whose item sets have a Jaccard similarity of at least 0.05."""
    return overlap.feed_overlap(read_table(spark, data_dir, "offer_sightings"))


def cross_category_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items seen in feeds of multiple categories, with their most frequent category."""
    return mixing.cross_category_items(read_table(spark, data_dir, "offer_sightings"))
