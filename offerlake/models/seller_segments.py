"""Cluster sellers by pricing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.money import hundredths
from offerlake.sources.scratch import materialize

_FEATURE_COLUMNS = ["mean_discount", "badge_share", "prices_per_item"]


def seller_profiles(history: DataFrame) -> DataFrame:
    """Compute each seller's mean discount, share of rows with a promotion badge and repricing frequency."""
    row_count = F.count("*")
    return (
        history.filter("seller IS NOT NULL")
        .groupBy("seller")
        .agg(
            (F.zeroifnull(F.sum(hundredths())) / row_count / 100).alias(
                "mean_discount"
            ),
            (F.count("promotion_type") / row_count).alias("badge_share"),
            (row_count / F.count_distinct("item_id")).alias("prices_per_item"),
        )
    )


def segment_sellers(
    history: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each seller's profile and `segment`, assigned by k-means on the standardised profiles."""
    profiles = materialize(seller_profiles(history))
    if profiles.select(_FEATURE_COLUMNS).distinct().limit(2).count() < 2:
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="traits").transform(
        profiles
    )
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).select("seller", *_FEATURE_COLUMNS, "segment")
