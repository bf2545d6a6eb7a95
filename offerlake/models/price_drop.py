"""Predict whether an item will be observed at a lower price within a week.

Training examples use rolling historical cutoffs. Every earlier day with a complete following week serves
as a cutoff, across the full history of sightings.

To avoid attributing a site-wide sale to individual items, each feature is mean-centred per cutoff, and
the following week's market-wide price change is included as a control variable during training.
Predictions assume a flat market.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.times import DAY, timestamp_literal, to_micros, micros_between
from offerlake.pricing.timelines import build_observations
from offerlake.sources.scratch import materialize

HORIZON_DAYS = 7

# Features cover the last price relative to the past week's prices, price volatility and observation frequency.
_FEATURES = {
    "above_low": "double(last_price > low)",
    "below_high": "double(last_price < high)",
    "room_down": "least(log1p(last_price) - log1p(low), 0.3)",
    "room_up": "least(log1p(high) - log1p(last_price), 0.3)",
    "above_mean": "greatest(least(log1p(last_price) - mean_log_price, 0.2), -0.2)",
    "exposure": "log(observations)",
    "days_seen": "double(days_seen)",
    "days_idle": "double(cutoff - last_day)",
}


def _build_examples(sightings: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features and the `dropped` label per item and rolling cutoff (a day offset from `cutoff`)."""
    collected_at = F.col("collected_at")
    prior_sightings = sightings.filter(collected_at < timestamp_literal(cutoff))
    lookback_aggs = {
        "last_price": "max_by(close, day)",
        "low": "min(low)",
        "high": "max(high)",
        "mean_log_price": "avg(log1p(close))",
        "observations": "sum(observations)",
        "days_seen": "count(*)",
        "last_day": "max(day)",
    }
    return (
        build_observations(prior_sightings)
        .groupBy(
            "item_id",
            F.floor(
                micros_between(timestamp_literal(cutoff), collected_at) / to_micros(DAY)
            ).alias("day"),
        )
        .agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.max_by("price", collected_at).alias("close"),
            F.count("*").alias("observations"),
        )
        .repartition("item_id")
        .withColumn(
            "cutoff",
            F.explode(
                F.sequence(
                    F.col("day") - (HORIZON_DAYS - 1), F.col("day") + HORIZON_DAYS
                )
            ),
        )
        .filter((F.col("cutoff") == 0) | (F.col("cutoff") <= -HORIZON_DAYS))
        .groupBy("item_id", "cutoff")
        .agg(
            F.expr("min(low) FILTER (WHERE day >= cutoff) AS coming_low"),
            F.expr(
                "avg(log1p(close)) FILTER (WHERE day >= cutoff) AS coming_log_price"
            ),
            *[
                F.expr(f"{expr} FILTER (WHERE day < cutoff) AS {name}")
                for name, expr in lookback_aggs.items()
            ],
        )
        .filter("last_price IS NOT NULL")
        .selectExpr(
            "item_id",
            "cutoff",
            "last_price",
            "double(coalesce(coming_low < last_price, false)) AS dropped",
            # Bound the change so that a misparsed price cannot distort the market average.
            "tanh(5 * (coming_log_price - log1p(last_price))) AS coming_move",
            *[f"{expr} AS {name}" for name, expr in _FEATURES.items()],
        )
    )


def predict_price_drop(sightings: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict `drop_probability` for each item observed in the week before `cutoff`, using only earlier sightings."""
    examples = materialize(_build_examples(sightings, cutoff))
    num_examples, num_drops = (
        examples.filter("cutoff < 0")
        .selectExpr("count(*)", "count_if(dropped = 1)")
        .first()
    )
    # One row per cutoff day, so this is small enough to broadcast.
    market_stats = examples.groupBy("cutoff").agg(
        F.struct(*[F.avg(name).alias(name) for name in _FEATURES]).alias("mean"),
        F.zeroifnull(F.avg("coming_move")).alias("market_move"),
    )
    centred = examples.join(F.broadcast(market_stats), "cutoff").withColumns(
        {name: F.expr(f"{name} - mean.{name}") for name in _FEATURES}
    )
    training = centred.filter("cutoff < 0")
    scoring = centred.filter("cutoff = 0")

    # Fall back to the smoothed base rate unless the training data contains both classes.
    probability = F.lit((num_drops + 1) / (num_examples + 2))
    if 0 < num_drops < num_examples:
        stages = [
            VectorAssembler(
                inputCols=[*_FEATURES, "market_move"], outputCol="features"
            ),
            LogisticRegression(
                labelCol="dropped", regParam=0.001, maxIter=30, tol=1e-4
            ),
        ]
        scoring = Pipeline(stages=stages).fit(training).transform(scoring)
        probability = vector_to_array(F.col("probability"))[1]
    return scoring.select(
        "item_id", "last_price", probability.alias("drop_probability")
    )
