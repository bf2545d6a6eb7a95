"""Detect items that appear in feeds of multiple categories, which makes their stored category arbitrary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.collection.normalization import GENERAL_CATEGORY


def cross_category_items(sightings: DataFrame) -> DataFrame:
    """Return items seen in more than one category, with their most frequent category by visit count.

    Uncategorized feeds are excluded because they list items from every category by design.
    """
    total_visits = F.sum("visits")
    return (
        sightings.filter(F.col("category") != GENERAL_CATEGORY)
        .groupBy("item_id", "category")
        .agg(F.count_distinct("execution_id", "source_index").alias("visits"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("categories"),
            total_visits.alias("visits"),
            F.min_by("category", F.struct(-F.col("visits"), "category")).alias(
                "main_category"
            ),
            (F.max("visits") / total_visits).alias("main_share"),
        )
        .filter("categories > 1")
    )
