"""Estimate fair prices for new items, to evaluate deals that have no price history yet."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import words
from offerlake.functions.times import timestamp_literal
from offerlake.history.current import current_row_agg
from offerlake.sources.scratch import materialize

# Ridge penalty as a pseudo-count: each token's coefficient is shrunk as if this many items showed no effect.
PRIOR_ITEMS = 0.5
NUM_FEATURES = 1 << 18


def estimate_fair_price(
    history: DataFrame, new_since: datetime, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Estimate a `fair_price` for each item first collected at or after `new_since`.

    Fits a ridge regression of older items' log prices on their title words and category, with every token
    hashed into one of `num_features` buckets. Predictions are clipped to the training price range, and are
    null if there are no older items.
    """
    tokens = F.array_append(words("title"), F.concat(F.lit("category "), "category"))
    items = materialize(
        history.groupBy("item_id")
        .agg(
            current_row_agg("title", "category", "price").alias("current"),
            (F.min("collected_at") >= timestamp_literal(new_since)).alias("is_new"),
        )
        .select("item_id", "is_new", "current.*")
        .filter("price > 0")
        .withColumn("tokens", tokens)
    )
    new_items = items.filter("is_new")
    training = items.filter("NOT is_new").select(
        "tokens", F.log("price").alias("label")
    )
    num_examples, min_label, max_label = training.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()

    fair_price = F.lit(None).cast("double")
    if num_examples:
        penalty = PRIOR_ITEMS / num_examples
        stages = [
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            LinearRegression(
                regParam=penalty,
                standardization=False,
                solver="l-bfgs",
                maxIter=60,
                tol=1e-4,
            ),
        ]
        new_items = Pipeline(stages=stages).fit(training).transform(new_items)
        fair_price = F.exp(
            F.greatest(F.lit(min_label), F.least(F.lit(max_label), "prediction"))
        )
    return new_items.select(
        "item_id", "category", "price", fair_price.alias("fair_price")
    )
