"""Skew-resistant ordered window operations that split hot keys across tasks.

A window partitioned by item would sort a sponsored item's rows, possibly a third of the table, on one
core. These operators split a hot key's timeline into slices, usually hourly. Each slice is aggregated to
one row, a window over those rows computes the state carried into each slice, and that state is added to
the slice as a seed row that sorts before its data rows. The results match those of a plain window.

Each operator takes `is_hot`, a predicate on the keys that selects which ones to slice. It only affects
partitioning and never changes the result.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerlake.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from offerlake.operators.frequent import frequent_values
from offerlake.operators.measures import (
    Measure,
    agg_exprs,
    window_agg_exprs,
    max_measure,
    values,
)

# A key is hot if it reaches both this fraction of the table and this row count.
HOT_KEY_FRACTION = 1 / 4000
HOT_ROWS = 1000


def hot_key_condition(df: DataFrame, key: str) -> Column:
    """Return a predicate matching the hot values of a string column (a few thousand at most).

    Most keys have about one row per hour, so slicing every key would double the shuffle volume, whereas
    detecting the hot keys only requires a scan of this column.
    """
    hot_keys = frequent_values(df, [key], HOT_KEY_FRACTION).filter(
        F.col("estimated_rows") >= HOT_ROWS
    )
    return F.col(key).isin([row.value for row in hot_keys.collect()])


def shared(aggregated: DataFrame) -> DataFrame:
    """Block predicate pushdown so that consumers with different filters reuse one scan and one shuffle.

    The rows are unchanged. Spark would push the hot-key filter into a separate scan, but cannot push it
    through a generator.
    """
    return aggregated.selectExpr("inline(array(struct(*)))")


def with_prior_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_hot: Column | bool = True,
    *,
    slices: Column | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add each measure aggregated over all preceding rows of the same key (null for a key's first row).

    `slices` must be non-decreasing along `order_by`. It defaults to the hour of the first sort column.
    """
    is_hot = F.lit(is_hot)
    slices = period_number(order_by[0]) if slices is None else slices
    sliced = df.withColumns(
        {"_slice": F.when(is_hot, slices), "_real": F.lit(True)} | values(measures)
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.filter(is_hot)
        .groupBy(*keys, "_slice")
        .agg(*agg_exprs(measures))
        .withColumns(window_agg_exprs(measures, prior_slices_window))
    )
    prior_rows_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first("_real"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(window_agg_exprs(measures, prior_rows_window))
        .filter("_real")
        .drop("_slice", "_real")
    )


def as_of_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    time: str,
    tolerance: timedelta,
    is_hot: Column,
) -> DataFrame:
    """Add a `match` struct holding the key's latest `lookup` row at or before each row's time.

    `match` is null if there is no such row within `tolerance`. The tables are unioned into one timeline,
    which avoids the row explosion of a range join.
    """
    payload_cols = [name for name in lookup.columns if name not in (*keys, time)]
    lookup_rows = lookup.select(
        *keys, time, F.struct(time, *payload_cols).alias("match")
    )
    timeline = df.withColumn("_asks", F.lit(True)).unionByName(
        lookup_rows, allowMissingColumns=True
    )
    matched = (
        with_prior_aggregates(
            timeline, keys, [time, "_asks"], is_hot, match=max_measure("match")
        )
        .filter("_asks")
        .drop("_asks")
    )
    within_tolerance = micros_between(f"match.{time}", time) <= to_micros(tolerance)
    return matched.withColumn("match", F.when(within_tolerance, F.col("match")))


def add_expiry_events(
    df: DataFrame, time: str, lookback: timedelta, is_hot: Column
) -> DataFrame:
    """Emit each row plus an `_expiring` copy, timestamped at the last instant a trailing window includes it.

    A trailing window starts partway through an earlier slice. That slice's expiry events fall into the
    `_slice` where the window ends, so both window boundaries are in one partition. Non-hot keys use
    slices as long as the window, so they have no interior slices.
    """
    return (
        df.withColumn("_expiring", F.explode(F.lit([False, True])))
        .withColumn(
            time,
            F.when(F.col("_expiring"), shift_timestamp(time, lookback)).otherwise(
                F.col(time)
            ),
        )
        .withColumn(
            "_slice",
            F.when(is_hot, period_number(time, HOUR)).otherwise(
                period_number(time, lookback)
            ),
        )
    )


def interior_hours_window(keys: Sequence[str], lookback: timedelta) -> WindowSpec:
    """Return a window over a hot key's hourly slices strictly between a trailing window's boundary slices."""
    if lookback % HOUR or lookback < 2 * HOUR:
        raise ValueError(
            f"a trailing window must last a whole number of hours, at least two, not {lookback}"
        )
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(1 - lookback // HOUR, -1)
    )


def trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    lookback: timedelta,
    is_hot: Column,
) -> DataFrame:
    """Compute the rolling min (`prior_low`) and max (`prior_high`) of `value` over [time - lookback, time).

    Requires one row per key and time. A sliding frame would rescan the window for every row, so this uses
    running aggregates for the two boundary slices and pre-aggregates any hours between them.
    """
    interior_window = interior_hours_window(keys, lookback)
    seed_rows = (
        df.filter(is_hot)
        .groupBy(*keys, period_number(time).alias("_slice"))
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .withColumn(
            "extremes",
            F.array(
                F.min("low").over(interior_window), F.max("high").over(interior_window)
            ),
        )
        .select(
            *keys,
            "_slice",
            F.explode("extremes").alias(value),
            F.lit(False).alias("_expiring"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    is_expiring = F.col("_expiring")
    prior_window = slice_window.orderBy(F.asc_nulls_first(time)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    unexpired_window = slice_window.orderBy(
        F.desc(time), F.desc(is_expiring)
    ).rowsBetween(Window.unboundedPreceding, 0)
    new_value = F.when(~is_expiring, F.col(value))
    expiring_value = F.when(is_expiring, F.col(value))
    return (
        add_expiry_events(df.select(*keys, time, value), time, lookback, is_hot)
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "prior_low": F.least(
                    F.min(new_value).over(prior_window),
                    F.min(expiring_value).over(unexpired_window),
                ),
                "prior_high": F.greatest(
                    F.max(new_value).over(prior_window),
                    F.max(expiring_value).over(unexpired_window),
                ),
            }
        )
        .filter(~is_expiring & F.isnotnull(time))
        .select(*keys, time, "prior_low", "prior_high")
    )
