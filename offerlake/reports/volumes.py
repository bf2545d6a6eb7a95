"""Promotion volume and discount reports. These count history rows, so an item with three prices counts three times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.cards import badge
from offerlake.functions.money import hundredths, mean_discount, ratio_to_one_decimal
from offerlake.functions.times import MARKET_TIMEZONE, local_date


def _promotion_count() -> Column:
    return F.count("*").alias("promotions")


def _promotion_aggs() -> list[Column]:
    return [
        _promotion_count(),
        F.count_distinct("item_id").alias("items"),
        mean_discount().alias("mean_discount"),
    ]


def category_report(history: DataFrame) -> DataFrame:
    max_discount = ratio_to_one_decimal(F.max(hundredths()), F.lit(100)).alias(
        "max_discount"
    )
    return (
        history.groupBy("category_name")
        .agg(*_promotion_aggs(), max_discount)
        .orderBy(F.desc("promotions"))
    )


def promotion_type_report(history: DataFrame) -> DataFrame:
    return (
        history.groupBy(badge().alias("badge"))
        .agg(_promotion_count(), mean_discount().alias("mean_discount"))
        .orderBy(F.desc("promotions"))
    )


def category_type_report(history: DataFrame) -> DataFrame:
    return (
        history.groupBy("category_name", badge().alias("badge"))
        .agg(_promotion_count())
        .orderBy("category_name", F.desc("promotions"))
    )


def discount_cube(history: DataFrame, zone: str = MARKET_TIMEZONE) -> DataFrame:
    """Aggregate over all grouping sets of category, badge and local day of first collection.

    `level` is the grouping ID: a rolled-up dimension is null and contributes 4, 2 or 1, respectively.
    """
    dimensions = ["category_name", "badge", "day"]
    return (
        history.withColumns({"badge": badge(), "day": local_date("collected_at", zone)})
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("level"), *_promotion_aggs())
        .select("level", *dimensions, "promotions", "items", "mean_discount")
    )
