"""A blocked Bloom filter over the history's keys, stored as a table.

Each key sets a few bits within one 64-bit word. The filter is built with an aggregation and probed with
a join on the word index, so unlike `DataFrame.stat.bloomFilter` it never has to fit on one machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.sources.filesystem import Folder

# A word and its index take 16 bytes, or 3.2 bytes per key. The false positive rate is about 1 in 110.
KEYS_PER_WORD = 5
BITS_PER_KEY = 5
MIN_WORDS = 2048

_SIZE_FILE = "_word_count"


def _word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("dedupe_key"), F.lit(word_count)).alias("word")


def _bit_mask() -> Column:
    # Derive each bit position from a separate 6-bit chunk of a second hash.
    hash_expr = "xxhash64('bits', dedupe_key)"
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
    )


def write_bloom_filter(history: DataFrame, path: str) -> None:
    """Write a Bloom filter of the history's keys to a new directory. The size file acts as the commit marker."""
    word_count = max(MIN_WORDS, math.ceil(history.count() / KEYS_PER_WORD))
    history.groupBy(_word_index(word_count)).agg(
        F.bit_or(_bit_mask()).alias("bits")
    ).write.parquet(path)
    Folder(history.sparkSession, path).publish_text(
        _SIZE_FILE, str(word_count), draft="_draft"
    )


def probe_bloom_filter(batch: DataFrame, path: str) -> DataFrame:
    """Return each distinct key in the batch with a `maybe_known` flag. False means the key is definitely new."""
    spark = batch.sparkSession
    word_count = int(Folder(spark, path).read_text(_SIZE_FILE))
    bloom_filter = spark.read.schema("word bigint, bits bigint").parquet(path)
    keys = (
        batch.select("dedupe_key")
        .distinct()
        .select("*", _word_index(word_count), _bit_mask().alias("mask"))
    )
    return keys.join(bloom_filter, "word", "left").selectExpr(
        "dedupe_key", "(bits & mask) <=> mask AS maybe_known"
    )
