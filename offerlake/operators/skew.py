"""Joins and group aggregates for skewed tables, where one key may hold a third of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side is an aggregate on the join key. These helpers do not rely on AQE.
Salts are hashed from row values rather than random, so partitioning is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.measures import Measure, agg_exprs, window_agg_exprs, values
from offerlake.sources.scratch import materialize

NUM_SALTS = 1024
HOT_KEYS = 1024
BROADCAST_ROWS = 200_000
BLOCK_ROWS = 500
MAX_BLOCKS = 128


def _add_salt(df: DataFrame, spread: Sequence[str]) -> DataFrame:
    return df.withColumn("_salt", F.xxhash64(*spread).bitwiseAND(NUM_SALTS - 1))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add measures aggregated over all rows with the same non-null keys, like an unordered window.

    `spread` names the columns to salt by, which should vary within a key. A key's rows are processed per
    salt bucket, and the final aggregation combines at most `NUM_SALTS` partial results per key.
    """
    salted = _add_salt(df, spread)
    partial_aggs = (
        salted.withColumns(values(measures))
        .groupBy(*keys, "_salt")
        .agg(*agg_exprs(measures))
    )
    group_aggs = partial_aggs.withColumns(
        window_agg_exprs(measures, Window.partitionBy(*keys))
    )
    return salted.join(group_aggs, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the join keys of `df` by its `spread` columns.

    Each `lookup` row is replicated only for the salts that occur with its key, so rare keys stay cheap.
    """
    salted = _add_salt(df, spread)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a narrow lookup table, or use a salted join if it is too large. Triggers a count."""
    if lookup.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread, how)


def block_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join without producing all of a hot key's row pairs in one task.

    For the `HOT_KEYS` most frequent keys, each side is hashed into blocks by its id, and each block pair
    is joined separately. AQE cannot do this because it detects skew by input bytes, not output rows.
    """
    key_counts = (
        left.select(key)
        .union(right.select(key))
        .groupBy(key)
        .count()
        .filter(F.col("count") > 2 * BLOCK_ROWS)
    )
    required_blocks = F.least(
        F.ceil(F.col("count") / (2 * BLOCK_ROWS)), F.lit(MAX_BLOCKS)
    )
    hot_keys = materialize(
        key_counts.orderBy(F.desc("count"), key)
        .limit(HOT_KEYS)
        .select(key, required_blocks.alias("_blocks"))
    )
    if hot_keys.isEmpty():
        return left.join(right, key)
    join_keys = [key, "_left", "_right"]
    # An explicit partition count stops AQE from coalescing the small blocks back into one task.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_blocks(
        df: DataFrame, id_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        num_blocks = F.coalesce("_blocks", F.lit(1))
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn(block_col, F.pmod(F.xxhash64(id_col), num_blocks))
            .withColumn(
                other_block_col, F.explode(F.sequence(F.lit(0), num_blocks - 1))
            )
            .drop("_blocks")
            .repartition(num_partitions, *join_keys)
        )

    left_blocks = assign_blocks(left, left_id, "_left", "_right")
    right_blocks = assign_blocks(right, right_id, "_right", "_left")
    return (
        left_blocks.hint("merge").join(right_blocks, join_keys).drop("_left", "_right")
    )


def with_group_aggregates_unsalted(
    df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like `with_group_aggregates`, for data that may have exact duplicates, which salting cannot distribute.

    The aggregates of the `HOT_KEYS` largest groups are broadcast, so their rows are never shuffled.
    Each remaining group holds less than 1 / `HOT_KEYS` of the table.
    """
    keys = list(keys)
    group_size = F.count("*").alias("_n")
    group_aggs = materialize(
        df.withColumns(values(measures))
        .groupBy(keys)
        .agg(group_size, *agg_exprs(measures))
    )
    hot_aggs = F.broadcast(group_aggs.orderBy(F.desc("_n"), *keys).limit(HOT_KEYS))
    non_hot_rows = df.join(hot_aggs, keys, "left_anti").join(group_aggs, keys)
    return df.join(hot_aggs, keys).unionByName(non_hot_rows).drop("_n")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
