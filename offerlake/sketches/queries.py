"""Sketch-based queries over the tables in a data directory. Sketches are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators.frequent import frequent_values
from offerlake.sketches.known_keys import probe_bloom_filter, write_bloom_filter
from offerlake.sketches.quantiles import discount_quantiles
from offerlake.sketches.reach import item_reach, write_daily_sketches
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item counts per category, daily and over the trailing week."""
    path = Scratch(spark).path("item_sketches")
    write_daily_sketches(read_table(spark, data_dir, "offer_sightings"), path)
    return item_reach(spark, path)


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount quantiles per category, to distinguish typical discounts from outliers."""
    return discount_quantiles(read_table(spark, data_dir, "price_history"))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and sellers that appear in at least 0.1% of sightings."""
    return frequent_values(
        read_table(spark, data_dir, "offer_sightings"), ["item_id", "seller"]
    )


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to flag staged keys that may already exist in the history."""
    path = Scratch(spark).path("key_filter")
    write_bloom_filter(read_table(spark, data_dir, "price_history"), path)
    return probe_bloom_filter(read_table(spark, data_dir, "staged_offers"), path)
