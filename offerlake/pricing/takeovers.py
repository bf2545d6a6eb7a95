"""Seller rankings based on takeovers of an item's lowest price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.measures import latest
from offerlake.operators.timeline import (
    hot_key_condition,
    with_prior_aggregates,
    shared,
)
from offerlake.operators.walks import pagerank
from offerlake.pricing.timelines import ITEM_KEY, TIME_ORDER
from offerlake.sources.scratch import materialize


def count_takeovers(sightings: DataFrame) -> DataFrame:
    """Return edges whose `weight` counts how often an item's cheapest seller changed from `source` to `target`."""
    cheapest_sellers = (
        sightings.filter("seller IS NOT NULL")
        .groupBy(*ITEM_KEY, *TIME_ORDER)
        .agg(F.min(F.struct("price", "seller"))["seller"].alias("seller"))
        .transform(shared)
    )
    return (
        with_prior_aggregates(
            cheapest_sellers,
            ITEM_KEY,
            TIME_ORDER,
            hot_key_condition(sightings, "item_id"),
            previous=latest("collected_at", "seller"),
        )
        .filter("previous.seller != seller")
        .groupBy(
            F.col("previous.seller").alias("source"), F.col("seller").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def seller_takeover_rank(sightings: DataFrame) -> DataFrame:
    """Return each seller's wins, losses and PageRank `score`, which favors wins over strong competitors."""
    edges = materialize(count_takeovers(sightings))
    win_loss_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (seller, wins, losses)"
        )
        .groupBy("seller")
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    )
    return win_loss_counts.join(
        pagerank(edges).withColumnRenamed("node", "seller"), "seller"
    )
