"""Global row indexes and running totals, computed without moving the table to a single partition.

Rows are range-partitioned, sorted and materialized, which fixes the sampled partition boundaries. Only one
value per partition is aggregated and broadcast. The sort key must be unique, and since range partitioning
reads its input twice, the input should be cheap to read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerlake.sources.scratch import materialize


def _sort_into_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_col)


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row index as `output_col`."""
    partitioned = _sort_into_partitions(df, order_by)
    partition_sizes = partitioned.groupBy("_slice").agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    offsets = partition_sizes.select(
        "_slice",
        (
            _exclusive_prefix_sum("size", Window.orderBy("_slice")) - F.col("first")
        ).alias("_shift"),
    )
    row_index = F.col("_row") + F.col("_shift")
    return (
        partitioned.join(F.broadcast(offsets), "_slice")
        .withColumn(output_col, row_index)
        .drop("_slice", "_row", "_shift")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of `value_col`, excluding the current row, as `output_col`."""
    partitioned = _sort_into_partitions(df, order_by)
    partition_totals = partitioned.groupBy("_slice").agg(
        F.sum(value_col).alias("total")
    )
    offsets = partition_totals.select(
        "_slice",
        _exclusive_prefix_sum("total", Window.orderBy("_slice")).alias("_start"),
    )
    running_total = F.col("_start") + _exclusive_prefix_sum(
        value_col, Window.partitionBy("_slice").orderBy("_row")
    )
    return (
        partitioned.join(F.broadcast(offsets), "_slice")
        .withColumn(output_col, running_total)
        .drop("_slice", "_row", "_start")
    )
