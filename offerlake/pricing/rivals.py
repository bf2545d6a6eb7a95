"""Lowest competitor price for each item over a trailing window.

The best competitor quote is the cheapest quote overall, unless that is the seller's own, in which case it
is the cheapest quote from any other seller. Any time range can therefore be summarized by two quotes,
regardless of the number of sellers, which avoids a self-join. As in `operators.timeline`, the trailing
window is split into two boundary slices and, for hot keys, a pre-aggregate of the hours in between.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.times import DAY, period_number
from offerlake.operators.ranking import top_per_group
from offerlake.operators.timeline import (
    hot_key_condition,
    interior_hours_window,
    shared,
    add_expiry_events,
)

_ITEM_SLICE_KEYS = ["item_id", "_slice"]


def _top_quotes_in_prior_hours(quotes: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the two cheapest quotes from distinct sellers in the preceding full hours, per item and hour.

    Each hour contributes at most two candidates, which bounds the size of the collected list.
    """
    hourly_min_prices = quotes.groupBy(
        "item_id", period_number("collected_at").alias("_slice"), "seller"
    ).agg(F.min("price").alias("price"))
    hours_window = interior_hours_window(["item_id"], lookback)
    top_two_expr = "array(get(recent, 0), get(filter(recent, quote -> quote.seller != recent[0].seller), 0))"
    return (
        top_per_group(hourly_min_prices, _ITEM_SLICE_KEYS, ["price", "seller"], 2)
        .withColumn(
            "recent",
            F.sort_array(
                F.collect_list(F.struct("price", "seller")).over(hours_window)
            ),
        )
        .filter("position = 1")
        .selectExpr(
            *_ITEM_SLICE_KEYS,
            f"inline(array_compact({top_two_expr}))",
            "false AS _expiring",
        )
    )


def _with_running_rival(
    rows: DataFrame, name: str, is_eligible: Column, order_by: Column
) -> DataFrame:
    """Add the running best competitor quote among each slice's eligible rows, ordered by `order_by`.

    When a quote and the previous best come from different sellers, the higher one is a runner-up
    candidate. The runner-up is the running minimum of these candidates: when the cheapest seller
    changes, the previous best quote is lower than all earlier candidates.
    """
    window = Window.partitionBy(*_ITEM_SLICE_KEYS).orderBy(order_by)
    quote = F.when(is_eligible, F.struct("price", "seller"))
    previous_best = F.min(quote).over(window.rowsBetween(Window.unboundedPreceding, -1))
    candidate = F.when(
        is_eligible & (F.col("seller") != F.col("_leader.seller")),
        F.greatest(quote, "_leader"),
    )
    rival = F.when(F.col("_best.seller") != F.col("seller"), F.col("_best")).otherwise(
        F.min(candidate).over(window)
    )
    return (
        rows.withColumns({"_leader": previous_best, "_best": F.min(quote).over(window)})
        .withColumn(name, rival)
        .drop("_leader", "_best")
    )


def rival_prices(sightings: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Return each seller's quote with the lowest competitor quote in the `lookback` window ending at its timestamp."""
    quotes = (
        sightings.filter("seller IS NOT NULL")
        .groupBy("item_id", "seller", "collected_at")
        .agg(F.min("price").alias("price"))
        .transform(shared)
    )
    is_hot_key = hot_key_condition(sightings, "item_id")
    is_expiry = F.col("_expiring")
    return (
        add_expiry_events(quotes, "collected_at", lookback, is_hot_key)
        .unionByName(
            _top_quotes_in_prior_hours(quotes.filter(is_hot_key), lookback),
            allowMissingColumns=True,
        )
        .transform(
            _with_running_rival, "newer", ~is_expiry, F.asc_nulls_first("collected_at")
        )
        .transform(_with_running_rival, "older", is_expiry, F.desc("collected_at"))
        .filter(~is_expiry & F.isnotnull("collected_at"))
        .withColumn("rival", F.least("newer", "older"))
        .selectExpr(
            *quotes.columns,
            "rival.price AS rival_price",
            "rival.seller AS rival_seller",
            "coalesce(rival.price < price, false) AS undercut",
        )
    )
