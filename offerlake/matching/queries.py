"""Product matching queries over the `price_history` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.matching import groups, titles
from offerlake.sources.tables import read_table


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings and catalogue entries into products by transitively matching titles and images."""
    return groups.product_groups(read_table(spark, data_dir, "price_history"))


def match_listings_to_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalogue entries for standalone listings by title similarity, with each pair's price difference."""
    return titles.match_listings_to_catalogue(
        read_table(spark, data_dir, "price_history")
    )
