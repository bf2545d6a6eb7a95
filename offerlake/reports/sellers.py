"""Seller rankings and market concentration for current offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.money import mean_discount
from offerlake.functions.text import (
    normalize_unicode,
    normalize_case_and_whitespace,
    has_text,
)
from offerlake.history.current import current_offers
from offerlake.operators.ranking import top_k


def top_sellers(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` sellers with the most current promotions. Seller names are not normalized."""
    seller_stats = (
        current_offers(history)
        .filter("seller IS NOT NULL")
        .groupBy("seller")
        .agg(F.count("*").alias("promotions"), mean_discount().alias("mean_discount"))
    )
    return top_k(seller_stats, [F.desc("promotions"), "seller"], k)


def seller_concentration(history: DataFrame) -> DataFrame:
    """Return the top seller and Herfindahl-Hirschman index (HHI) of each category's current offers.

    Names that differ only in case, whitespace or Unicode form count as one seller. Offers are aggregated
    before normalization, so the Python UDF processes each spelling once per category, not once per offer.
    """
    total_offers = F.sum("offers")
    return (
        current_offers(history)
        .filter(has_text("seller"))
        .groupBy("category_name", "seller")
        .agg(F.count("*").alias("offers"))
        .withColumn(
            "seller", normalize_case_and_whitespace(normalize_unicode("seller"))
        )
        .groupBy("category_name", "seller")
        .agg(total_offers.alias("offers"))
        .groupBy("category_name")
        .agg(
            total_offers.alias("offers"),
            F.count("*").alias("sellers"),
            F.min_by("seller", F.struct(-F.col("offers"), "seller")).alias(
                "top_seller"
            ),
            (F.max("offers") / total_offers).alias("top_share"),
            (F.sum(F.pow("offers", 2)) / F.pow(total_offers, 2)).alias("concentration"),
        )
    )
