"""Item price time series: observations, validity intervals, recurring prices and daily OHLC bars."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.money import percent_below
from offerlake.functions.times import HOUR, MARKET_TIMEZONE, local_date, periods_between
from offerlake.operators.measures import max_measure, latest, row_count
from offerlake.operators.timeline import (
    as_of_join,
    hot_key_condition,
    with_prior_aggregates,
    shared,
)
from offerlake.schemas import LINE_ID, MONEY

ITEM_KEY = ["item_id"]
TIME_ORDER = ["collected_at"]


def build_observations(sightings: DataFrame) -> DataFrame:
    """Return each item's lowest price at each collection time, whether or not it is discounted."""
    return shared(
        sightings.groupBy(*ITEM_KEY, *TIME_ORDER).agg(F.min("price").alias("price"))
    )


def find_price_changes(observations: DataFrame, is_hot_key: Column) -> DataFrame:
    """Return initial prices and price changes, with the `previous` observation and the count of `earlier` ones."""
    with_previous = with_prior_aggregates(
        observations,
        ITEM_KEY,
        TIME_ORDER,
        is_hot_key,
        previous=latest("collected_at", "price"),
        earlier=row_count(),
    )
    return with_previous.filter("price IS DISTINCT FROM previous.price")


def price_spells(sightings: DataFrame) -> DataFrame:
    """Return one validity interval (spell) for each period in which an item's price is unchanged.

    An interval has two boundaries: its own start, and either the next start or the end of the timeline.
    Each output row is built by pairing a boundary with the preceding one.
    """
    observations = build_observations(sightings)
    is_hot_key = hot_key_condition(sightings, "item_id")
    interval_starts = find_price_changes(observations, is_hot_key).selectExpr(
        "item_id",
        "collected_at",
        "price",
        "previous.price AS previous_price",
        "previous.collected_at AS last_seen_at",
        "coalesce(earlier, 0) AS earlier",
    )
    timeline_ends = observations.groupBy(ITEM_KEY).agg(
        F.max("collected_at").alias("collected_at"),
        F.max("collected_at").alias("last_seen_at"),
        F.count("price").alias("earlier"),
    )
    boundaries = with_prior_aggregates(
        interval_starts.unionByName(timeline_ends, allowMissingColumns=True),
        ITEM_KEY,
        ["collected_at", "earlier"],
        is_hot_key,
        spell=latest("earlier", "collected_at", "price", "previous_price"),
        spell_no=row_count(),
    )
    return boundaries.filter("spell IS NOT NULL").select(
        "item_id",
        "spell_no",
        "spell.price",
        F.col("spell.collected_at").alias("valid_from"),
        F.when(F.isnotnull("price"), F.col("collected_at")).alias("valid_to"),
        "last_seen_at",
        (F.col("earlier") - F.col("spell.earlier")).alias("observations"),
        "spell.previous_price",
        (-percent_below("spell.price", "spell.previous_price")).alias("change_percent"),
    )


def returning_prices(sightings: DataFrame) -> DataFrame:
    """Find prices that an item reverted to, with the number of recurrences and the longest gap."""
    is_hot_key = hot_key_condition(sightings, "item_id")
    # Unpivot each price change into a start event for the new price and an end event for the old one.
    price_events = find_price_changes(
        build_observations(sightings), is_hot_key
    ).selectExpr(
        "item_id",
        """stack(2, price, collected_at, false, previous.price, previous.collected_at, true)
           AS (price, collected_at, departs)""",
    )
    last_end_time = max_measure(F.when(F.col("departs"), F.col("collected_at")))
    return (
        with_prior_aggregates(
            price_events.filter("price IS NOT NULL"),
            [*ITEM_KEY, "price"],
            [*TIME_ORDER, "departs"],
            is_hot_key,
            left_at=last_end_time,
        )
        .filter("NOT departs AND left_at IS NOT NULL")
        .groupBy(*ITEM_KEY, "price")
        .agg(
            F.count("*").alias("returns"),
            F.max("collected_at").alias("last_return_at"),
            F.max(periods_between("left_at", "collected_at", HOUR)).alias(
                "longest_absence_hours"
            ),
        )
    )


def daily_price_bars(sightings: DataFrame, zone: str = MARKET_TIMEZONE) -> DataFrame:
    """Return OHLC prices per item and local day, forward-filling missing days with the last close.

    The window runs over one row per item and day, so its partition size is bounded by the number of days.
    """
    ohlc_aggs = {
        "open_price": F.min_by("price", "collected_at"),
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "close_price": F.max_by("price", "collected_at"),
    }
    next_day = F.lead("day").over(Window.partitionBy(ITEM_KEY).orderBy("day"))
    is_observed = F.col("days_since_seen") == 0
    return (
        build_observations(sightings)
        .groupBy("item_id", local_date("collected_at", zone).alias("day"))
        .agg(
            F.count("*").alias("observations"),
            *[agg.alias(name) for name, agg in ohlc_aggs.items()],
        )
        .withColumn("gap", F.coalesce(F.datediff(next_day, "day") - 1, F.lit(0)))
        .withColumn("days_since_seen", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "item_id",
            F.date_add("day", "days_since_seen").alias("day"),
            F.when(is_observed, F.col("observations"))
            .otherwise(0)
            .alias("observations"),
            *[
                F.when(is_observed, F.col(name))
                .otherwise(F.col("close_price"))
                .alias(name)
                for name in ohlc_aggs
            ],
            "days_since_seen",
        )
    )


def staged_price_as_of(
    staged: DataFrame, sightings: DataFrame, tolerance: timedelta = 72 * HOUR
) -> DataFrame:
    """As-of join each distinct staged line to its item's last observed price within `tolerance`."""
    lines = staged.select(*LINE_ID, "item_id", "collected_at", "price").distinct()
    is_hot_key = hot_key_condition(
        sightings.select(ITEM_KEY).union(staged.select(ITEM_KEY)), "item_id"
    )
    return as_of_join(
        lines,
        build_observations(sightings),
        ITEM_KEY,
        "collected_at",
        tolerance,
        is_hot_key,
    ).select(
        *lines.columns,
        F.col("match.collected_at").alias("observed_at"),
        F.col("match.price").alias("observed_price"),
        (F.col("price") - F.col("match.price")).cast(MONEY).alias("difference"),
    )
