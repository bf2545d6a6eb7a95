"""Daily price indices per category. All windows and collected lists are bounded by the number of days."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.times import utc_date

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def daily_log_prices(sightings: DataFrame) -> DataFrame:
    """Return the log of each item's lowest positive price per category and UTC day."""
    return (
        sightings.where("price > 0")
        .groupBy("category", "item_id", utc_date("collected_at").alias("day"))
        .agg(F.log(F.min("price")).alias("log_price"))
    )


def chained_index(sightings: DataFrame) -> DataFrame:
    """Compute a chained Jevons index. Each `link` is the geometric mean day-over-day ratio of matched items."""
    item_window = Window.partitionBy("category", "item_id").orderBy("day")
    category_window = Window.partitionBy("category").orderBy("day")
    # Items are grouped by the day they were last priced. Only the latest group can match the previous day.
    is_consecutive = F.col("moves.since") == F.lag("day").over(category_window)
    return (
        daily_log_prices(sightings)
        .withColumns(
            {
                "since": F.lag("day").over(item_window),
                "move": F.col("log_price") - F.lag("log_price").over(item_window),
            }
        )
        .groupBy("category", "day", "since")
        .agg(F.count("*").alias("items"), F.avg("move").alias("move"))
        .groupBy("category", "day")
        .agg(
            F.sum("items").alias("items"),
            F.max(F.struct("since", "items", "move")).alias("moves"),
        )
        .withColumns(
            {
                "matched": F.when(is_consecutive, F.col("moves.items")).otherwise(0),
                "move": F.when(is_consecutive, F.col("moves.move")).otherwise(0.0),
            }
        )
        .select(
            "category",
            "day",
            "items",
            "matched",
            F.exp("move").alias("link"),
            (100 * F.exp(F.sum("move").over(category_window))).alias("price_index"),
        )
    )


def _normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums for the day-by-day normal equations of each category."""
    for batch in batches:
        for category, items in batch.groupby("category"):
            days_per_item = items["days"].map(len).to_numpy()
            days, day_idx = np.unique(
                np.concatenate(items["days"].to_list()), return_inverse=True
            )
            item_idx = np.repeat(np.arange(len(items)), days_per_item)
            log_prices = np.concatenate(items["log_prices"].to_list())
            centred = (
                log_prices
                - (np.bincount(item_idx, log_prices) / days_per_item)[item_idx]
            )
            incidence = np.zeros((len(items), len(days)))
            incidence[item_idx, day_idx] = 1
            cooccurrence = incidence.T @ (incidence / days_per_item[:, None])
            row_idx, col_idx = cooccurrence.nonzero()
            yield pd.DataFrame(
                {
                    "category": category,
                    "day": days[row_idx],
                    "other": days[col_idx],
                    "shared": cooccurrence[row_idx, col_idx],
                    "items": np.bincount(day_idx)[row_idx] * (row_idx == col_idx),
                    "centred": np.bincount(day_idx, centred)[row_idx]
                    * (row_idx == col_idx),
                }
            )


def _solve_day_effects(entries: pd.DataFrame) -> pd.DataFrame:
    """Solve one category's normal equations for the days connected to its first day, whose effect is zero."""
    days = entries[entries["day"] == entries["other"]].sort_values("day")
    cooccurrence = (
        entries.pivot(index="day", columns="other", values="shared")
        .fillna(0.0)
        .to_numpy()
    )
    connected = np.arange(len(days)) == 0
    while (reachable := cooccurrence[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_idx = np.flatnonzero(connected)[1:]
    coefficients = (np.diag(days["items"]) - cooccurrence)[np.ix_(free_idx, free_idx)]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        coefficients, days["centred"].to_numpy()[free_idx]
    )
    return days[["category", "day", "items"]].assign(price_index=100 * np.exp(effects))


def repeat_sales_index(sightings: DataFrame) -> DataFrame:
    """Compute a least-squares price index by regressing log prices on item and day fixed effects.

    Centring each item on its own mean eliminates the item effects. This leaves one equation per
    category and day, aggregated in parallel over all items and then solved directly, without iterating.
    The index is null for days not connected to the first day through a chain of shared items.
    """
    return (
        daily_log_prices(sightings)
        .groupBy("category", "item_id")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("day").alias("day"), "log_price")
            ).alias("priced")
        )
        .selectExpr("category", "priced.day AS days", "priced.log_price AS log_prices")
        .mapInPandas(
            _normal_equations,
            "category string, day int, other int, shared double, items long, centred double",
        )
        .groupBy("category", "day", "other")
        .agg(*[F.sum(name).alias(name) for name in ("shared", "items", "centred")])
        .groupBy("category")
        .applyInPandas(
            _solve_day_effects,
            "category string, day int, items long, price_index double",
        )
        .withColumn("day", F.date_from_unix_date("day"))
    )
