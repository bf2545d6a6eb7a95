"""Predict an item's category from its title. The stored category only identifies the feed that listed it.

The model is naive Bayes, stored as a table with one row per token and applied with a join. The vocabulary
stays distributed, so rare tokens such as model numbers are retained regardless of catalogue size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import words
from offerlake.history.current import current_offers
from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize

# Chosen by cross-validation on the training labels. Titles are short, so more smoothing overwhelms the signal.
SMOOTHING = 0.1
MAX_CATEGORIES = 1000

# Token weights are summed in fixed point at this precision, so scores do not depend on summation order.
_UNIT = 1e-9


def classify_items(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each item's `predicted_category` and `confidence`, based on the distinct words in its title.

    Held-out and null labels are excluded from training. If no labels remain, both columns are null.
    """
    # Append an empty token to every title so that titles without words are still counted and scored.
    tokens = F.array_append(F.array_distinct(words("title")), "").alias("tokens")
    items = materialize(
        current_offers(history).select(
            "item_id", F.col("category").alias("feed_category"), tokens
        )
    )
    training = items.join(
        labels.filter("NOT held_out AND checked_category IS NOT NULL"), "item_id"
    )
    categories = (
        training.groupBy(F.col("checked_category").alias("name"))
        .agg(F.count("*").alias("items"), F.sum(F.size("tokens")).alias("tokens"))
        .sort("name")
        .take(MAX_CATEGORIES + 1)
    )
    if len(categories) > MAX_CATEGORIES:
        raise ValueError(f"the labels name more than {MAX_CATEGORIES} categories")
    if not categories:
        return items.drop("tokens").selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )

    counts = [
        F.count_if(F.col("checked_category") == category.name)
        for category in categories
    ]
    token_weights = F.array(
        *[(F.log1p(count / SMOOTHING) / _UNIT).cast("long") for count in counts]
    )
    training_tokens = training.select(
        "checked_category", F.explode("tokens").alias("token")
    )
    vocabulary = materialize(
        training_tokens.groupBy("token").agg(token_weights.alias("evidence"))
    )
    smoothing_mass = SMOOTHING * vocabulary.count()

    scores = [
        math.log(category.items)
        + F.count("*") * math.log(SMOOTHING / (category.tokens + smoothing_mass))
        + F.sum(F.col("evidence")[index]) * _UNIT
        for index, category in enumerate(categories)
    ]
    item_tokens = items.select(
        "item_id", "feed_category", F.explode("tokens").alias("token")
    )
    category_names = F.lit([category.name for category in categories])
    return (
        lookup_join(item_tokens, vocabulary, ["token"], ["item_id"])
        .groupBy("item_id", "feed_category")
        .agg(F.array(*scores).alias("scores"))
        .withColumn("best", F.array_max("scores"))
        .select(
            "item_id",
            "feed_category",
            F.element_at(
                category_names, F.expr("int(array_position(scores, best))")
            ).alias("predicted_category"),
            F.expr(
                "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)) AS confidence"
            ),
        )
    )
