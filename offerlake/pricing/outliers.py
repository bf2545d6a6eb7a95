"""Detection of likely price parsing errors, such as an instalment amount or cents appended to the integer part."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.measures import max_measure, min_measure, total
from offerlake.operators.skew import lookup_join, with_group_aggregates
from offerlake.operators.timeline import hot_key_condition, with_prior_aggregates
from offerlake.schemas import CARD_ID
from offerlake.sources.scratch import materialize

# Prices are ranked in log-scale bands that are about 1.6% wide.
_BANDS_PER_LOG_UNIT = 64


def with_median_prices(
    price_counts: DataFrame, is_hot: Column | bool = True
) -> DataFrame:
    """Add each item's total `sightings` and exact `median`, given sighting counts `n` per item and price.

    Spark's `median` collects all of a group's distinct values in one task. This instead uses a cumulative
    count of cheaper sightings to find the one or two middle prices. Only items matching `is_hot` are
    partitioned by price band for ranking.
    """
    price_band = F.floor(F.log1p("price") * _BANDS_PER_LOG_UNIT)
    with_totals = with_group_aggregates(
        price_counts, ["item_id"], ["price"], sightings=total("n")
    )
    ranked = with_prior_aggregates(
        with_totals,
        ["item_id"],
        ["price"],
        is_hot,
        slices=price_band,
        cheaper=total("n"),
    )
    ranked = materialize(ranked.fillna({"cheaper": 0}))
    middle_price = F.expr(
        "IF(sightings BETWEEN 2 * cheaper AND 2 * (cheaper + n), price, NULL)"
    )
    with_bounds = with_group_aggregates(
        ranked,
        ["item_id"],
        ["price"],
        lower=min_measure(middle_price),
        upper=max_measure(middle_price),
    )
    return with_bounds.selectExpr(
        *price_counts.columns, "sightings", "(lower + upper) / 2 AS median"
    )


def price_outliers(
    sightings: DataFrame, factor: int = 5, min_sightings: int = 5
) -> DataFrame:
    """Return distinct sightings priced above `factor` times, or below 1 / `factor` of, their item's median."""
    cards = sightings.select(*CARD_ID, "item_id", "price")
    price_counts = (
        cards.distinct().groupBy("item_id", "price").agg(F.count("*").alias("n"))
    )
    price, median = F.col("price"), F.col("median")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    outlier_prices = materialize(
        with_median_prices(price_counts, hot_key_condition(sightings, "item_id"))
        .filter((F.col("sightings") >= min_sightings) & direction.isNotNull())
        .select(
            "item_id",
            "price",
            median.cast("double").alias("median_price"),
            direction.alias("direction"),
        )
    )
    outliers = lookup_join(cards, outlier_prices, ["item_id", "price"], CARD_ID)
    return outliers.select(*cards.columns, "median_price", "direction").distinct()
