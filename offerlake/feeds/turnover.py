"""Item turnover and price changes between consecutive visits to a source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.measures import latest
from offerlake.operators.timeline import (
    hot_key_condition,
    with_prior_aggregates,
    shared,
)
from offerlake.sources.scratch import materialize

_VISIT_KEYS = ["source", "collected_at"]
_PRICE_CHANGE_OPERATORS = {"cheaper": "<", "dearer": ">", "unchanged": "="}


def feed_turnover(sightings: DataFrame) -> DataFrame:
    """Count the items added, removed, or retained at a lower, higher or equal price on each visit to a source.

    Each item is compared with its previous appearance in the source, which avoids a self-join of visits. Within
    a visit, the items with the most recent previous appearance count as retained if that was the preceding visit.
    """
    prices = shared(
        sightings.groupBy(*_VISIT_KEYS, "item_id").agg(F.min("price").alias("price"))
    )
    change_aggs = [
        F.expr(f"count_if(price {op} last.price) AS {name}")
        for name, op in _PRICE_CHANGE_OPERATORS.items()
    ]
    is_hot = hot_key_condition(sightings, "item_id")
    visits = materialize(
        with_prior_aggregates(
            prices,
            ["source", "item_id"],
            ["collected_at"],
            is_hot,
            last=latest("collected_at", "price"),
        )
        .groupBy(*_VISIT_KEYS, F.col("last.collected_at").alias("since"))
        .agg(F.count("*").alias("items"), *change_aggs)
        .groupBy(_VISIT_KEYS)
        .agg(
            F.sum("items").alias("items"),
            F.max(F.struct("since", "items", *_PRICE_CHANGE_OPERATORS)).alias("stayed"),
        )
    )
    return (
        with_prior_aggregates(
            visits,
            ["source"],
            ["collected_at"],
            previous=latest("collected_at", "items"),
        )
        .withColumn(
            "stayed", F.expr("IF(stayed.since = previous.collected_at, stayed, NULL)")
        )
        .selectExpr(
            *_VISIT_KEYS,
            "previous.collected_at AS previous_at",
            "items",
            "items - coalesce(stayed.items, 0) AS entered",
            "coalesce(previous.items, 0) - coalesce(stayed.items, 0) AS departed",
            *(
                f"coalesce(stayed.{name}, 0) AS {name}"
                for name in _PRICE_CHANGE_OPERATORS
            ),
        )
    )
