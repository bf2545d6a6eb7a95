"""Find the most frequent values (heavy hitters) using mergeable frequent-items sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Merge sketches in two levels so that no single task receives a sketch from every input partition.
_MERGE_GROUPS = 512


def frequent_values(
    df: DataFrame, dimensions: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Find each string column's values that occur in at least a `min_support` fraction of rows, in a single scan.

    Each sketch tracks `10 / min_support` values, so its error is below 0.3 times the threshold. There are
    no false negatives, and values below half the threshold are never reported.
    """
    max_tracked = math.ceil(10 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
        for name in dimensions
    ]
    top_k_estimates = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k}) AS {name}"
        )
        for name in dimensions
    ]
    merged = (
        df.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("_rows"), *sketches)
        # Spark cannot combine zero sketches. Grouping by a constant key produces no groups for an empty input.
        .groupBy(F.lit("all"))
        .agg(F.sum("_rows").alias("_rows"), *top_k_estimates)
    )
    return (
        merged.unpivot("_rows", list(dimensions), "dimension", "leaders")
        .selectExpr("dimension", "inline(leaders) AS (value, estimated_rows)", "_rows")
        .filter(
            F.isnotnull("value")
            & (F.col("estimated_rows") >= 0.9 * min_support * F.col("_rows"))
        )
        .drop("_rows")
    )
