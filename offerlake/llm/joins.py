"""Join helpers that broadcast small tables to avoid shuffling text and salt hot keys to reduce skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000
MAX_SALTS = 4_096


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is small. Larger ones use a shuffle join."""
    estimated_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def _find_hot_keys(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys and their salt counts. Keys past the limit each have under 1/`HOT_KEYS` of the rows."""
    return F.broadcast(
        sizes.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(HOT_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(hot_keys, keys, "left").withColumn(
        "_salts", F.coalesce("_salts", F.lit(1))
    )


def _with_salt(df: DataFrame, spread: Sequence[str]) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.xxhash64(*spread), "_salts"))


def salt_hot_keys(df: DataFrame, keys: list[str], spread: Sequence[str]) -> DataFrame:
    """Add `_salts`, the key's salt count (1 unless the key is hot), and `_salt`, the row's assigned salt."""
    return _with_salt(
        _with_salt_counts(df, _find_hot_keys(df.groupBy(keys).count(), keys), keys),
        spread,
    )


def replicate_across_salts(df: DataFrame) -> DataFrame:
    """Replicate each row `_salts` times, once per salt, so that it joins to every salted row with the same key."""
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `df` with a hash of the `spread` columns.

    Only `lookup` rows with hot keys are replicated. Pass a precomputed `count` per key as `sizes` to
    skip the count aggregation.
    """
    hot_keys = _find_hot_keys(
        df.groupBy(keys).count() if sizes is None else sizes, keys
    )
    salted = _with_salt(_with_salt_counts(df, hot_keys, keys), spread).drop("_salts")
    replicated = replicate_across_salts(_with_salt_counts(lookup, hot_keys, keys)).drop(
        "_salts"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
