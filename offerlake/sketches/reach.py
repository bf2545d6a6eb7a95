"""Approximate distinct item counts per category over any date range, using stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.times import utc_date

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def write_daily_sketches(sightings: DataFrame, path: str) -> None:
    """Append one sketch per category and UTC day. Sketches merge as set unions, so late data and reruns are safe."""
    (
        sightings.groupBy("category", utc_date("collected_at").alias("day"))
        .agg(F.hll_sketch_agg("item_id", REGISTER_BITS).alias("items"))
        .write.parquet(path, mode="append")
    )


def item_reach(spark: SparkSession, path: str, window_days: int = 7) -> DataFrame:
    """Estimate distinct items for each day that has a sketch, and for the `window_days` days ending on it."""
    is_sketch_day = F.col("ahead") == 0
    return (
        spark.read.schema("category string, day date, items binary")
        .parquet(path)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy("category", F.date_add("day", "ahead").alias("day"))
        .agg(
            F.bool_or(is_sketch_day).alias("sighted"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_sketch_day, F.col("items")))
            ).alias("items_day"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items_week"),
        )
        .filter("sighted")
        .drop("sighted")
    )
