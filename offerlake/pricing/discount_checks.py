"""Validation of advertised discounts against observed prices."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.money import is_promotion, percent_below
from offerlake.functions.times import WEEK, to_micros, micros_between
from offerlake.operators.measures import latest
from offerlake.operators.timeline import (
    hot_key_condition,
    with_prior_aggregates,
    shared,
    trailing_range,
)
from offerlake.pricing.timelines import (
    ITEM_KEY,
    TIME_ORDER,
    build_observations,
    find_price_changes,
)
from offerlake.schemas import CARD_ID


def verify_discounts(sightings: DataFrame, lookback: timedelta = 2 * WEEK) -> DataFrame:
    """Compare each distinct discounted sighting with its item's min and max price in the lookback window."""
    promotion_cols = [*CARD_ID, "item_id", "price", "original_price"]
    promotions = (
        sightings.filter(is_promotion())
        .select(*promotion_cols, "collected_at")
        .distinct()
    )
    price_ranges = trailing_range(
        build_observations(sightings),
        ITEM_KEY,
        "collected_at",
        "price",
        lookback,
        hot_key_condition(sightings, "item_id"),
    )
    return promotions.join(price_ranges, [*ITEM_KEY, *TIME_ORDER]).select(
        *promotion_cols,
        "prior_low",
        "prior_high",
        (F.col("prior_high") >= F.col("original_price")).alias("original_was_asked"),
        (F.col("price") < F.col("prior_low")).alias("beats_prior_low"),
        percent_below("price", "prior_low").alias("real_discount_percent"),
    )


def raise_then_discount(
    sightings: DataFrame,
    min_raise_factor: Decimal = Decimal("1.1"),
    max_gap: timedelta = WEEK,
) -> DataFrame:
    """Detect fake promotions: a price rise followed within `max_gap` by a "discount" at or above the base price."""
    # Take the lowest price per item and timestamp, breaking ties by the highest advertised original price.
    best_offer = F.max(F.struct((-F.col("price")).alias("negated"), "original_price"))
    observations = (
        sightings.groupBy(*ITEM_KEY, *TIME_ORDER)
        .agg(best_offer.alias("best"))
        .selectExpr(
            *ITEM_KEY, *TIME_ORDER, "-best.negated AS price", "best.original_price"
        )
        .transform(shared)
    )
    previous_change = latest(
        "collected_at", "price", F.col("previous.price").alias("base_price")
    )
    is_hot = hot_key_condition(sightings, "item_id")
    return (
        with_prior_aggregates(
            find_price_changes(observations, is_hot),
            ITEM_KEY,
            TIME_ORDER,
            is_hot,
            raised=previous_change,
        )
        .selectExpr(
            "item_id",
            "collected_at AS promoted_at",
            "raised.collected_at AS raised_at",
            "raised.base_price",
            "raised.price AS raised_price",
            "price AS promo_price",
            "original_price AS claimed_original",
        )
        .filter(F.col("raised_price") >= F.col("base_price") * min_raise_factor)
        .filter(
            "base_price <= promo_price AND promo_price < raised_price AND promo_price < claimed_original"
        )
        .filter(micros_between("raised_at", "promoted_at") <= to_micros(max_gap))
    )
