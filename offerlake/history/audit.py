"""Validate the price history against data quality rules and newer sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.columns import matching_condition_names
from offerlake.functions.money import dedupe_key, is_promotion, percent_below
from offerlake.functions.times import descending_time_key
from offerlake.history.current import current_offers

# Rounding a discount to two decimals introduces an error of at most 0.005.
DISCOUNT_TOLERANCE = 0.006


def audit_history(history: DataFrame) -> DataFrame:
    """Return one row per history row and violated rule, using a single scan with no shuffle."""
    discount = F.col("discount_percent")
    error = F.abs(discount - percent_below("price", "original_price"))
    violations = {
        "not_promotion": ~is_promotion(),
        "zero_discount": discount == 0,
        "wrong_discount": is_promotion()
        & (discount.isNull() | (error > DISCOUNT_TOLERANCE)),
        "wrong_key": F.col("dedupe_key") != dedupe_key(),
        "time_order": F.expr(
            "inserted_at < collected_at OR last_seen_at < inserted_at"
        ),
    }
    return history.select(
        "dedupe_key",
        F.explode(matching_condition_names(violations)).alias("rule"),
        "item_id",
        "execution_id",
    )


def confirm_current_promotions(history: DataFrame, sightings: DataFrame) -> DataFrame:
    """Classify each item's current row as confirmed, repriced, ended or unseen, based on newer sightings.

    Only promotions are merged, so an item that returns to full price stays in the current view indefinitely.
    Its latest sighting determines the actual status, with timestamp ties broken by lowest price.
    """
    sort_key = F.struct(
        descending_time_key("collected_at"),
        "price",
        (~is_promotion()).alias("undiscounted"),
        "collected_at",
    )
    verdict = (
        F.when(F.isnull("seen"), "unseen")
        .when(F.col("seen.undiscounted"), "ended")
        .when(F.col("seen.price") != F.col("price"), "repriced")
        .otherwise("confirmed")
    )
    return (
        current_offers(history)
        .join(
            sightings.groupBy("item_id").agg(F.min(sort_key).alias("seen")),
            "item_id",
            "left",
        )
        .withColumn("seen", F.expr("IF(seen.collected_at > last_seen_at, seen, NULL)"))
        .withColumns(
            {
                "sighted_at": F.col("seen.collected_at"),
                "sighted_price": F.col("seen.price"),
            }
        )
        .select(
            "item_id",
            "price",
            "last_seen_at",
            "sighted_at",
            "sighted_price",
            verdict.alias("verdict"),
        )
    )
