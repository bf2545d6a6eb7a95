"""Arrow and NumPy implementation of the `line_dedup` filtering steps, for CPU-bound clusters.

Spark interprets a lambda once per array element, and sorts prefix entries as separate rows. This module
computes the same token order, signatures and filters in vectorized batches of a few megabytes, and shuffles
the entries in packed binary blocks.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_slices,
)
from offerlake.llm.frames import WORD
from offerlake.operators.ranking import first_per_group

LEVEL_BITS = 7
LEVELS_PER_DOUBLING = 2
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BUCKET_ENTRIES = 250_000
PACKED_ENTRIES = 1_000_000
# All entries for a token are filtered in memory, so more frequent tokens fall back to the salted joins.
MAX_LIST_LENGTH = 1_000_000

BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)
ENTRY_DTYPE = np.dtype(
    [
        ("token", "i4"),
        ("size", "i4"),
        ("position", "i4"),
        ("line", "i8"),
        ("bits", "u8"),
        ("half_bits", "u8"),
    ]
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, computed eight bytes at a time, and each text's word offsets."""
    data, offsets = flatten_bytes(texts)
    # Separate the texts with a leading space, and append eight spaces to keep the last read in bounds.
    data = np.insert(data, np.append(offsets, [offsets[-1]] * 7), ord(" "))
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        hashes ^= uint64_view[positions] & BYTE_MASKS.take(remaining, mode="clip")
        for _ in range(2):
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes

    lengths = ends - starts
    hashes = update_hashes(lengths.view(np.uint64) * HASH_MULTIPLIER, starts, lengths)
    pending, consumed = np.flatnonzero(lengths > 8), 8
    while len(pending):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + consumed, lengths[pending] - consumed
        )
        pending = pending[lengths[pending] > consumed + 8]
        consumed = consumed + 8
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _count_tokens(lowercase_texts: DataFrame, counters: int) -> DataFrame:
    """Return the per-partition token `count` for each hash counter `id`, given one column of lowercase texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int64)
        for texts in text_slices(batch.column(0) for batch in batches):
            counts += np.bincount(
                (_hash_words(texts)[0] % counters).view(np.int64), minlength=counters
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    return lowercase_texts.mapInArrow(count_partition, "id long, count long")


def frequency_levels(
    texts: DataFrame, counters: int, common_fraction: float
) -> DataFrame:
    """Return one row with the log-scale frequency `levels` of all counters and the lowest `common` token level."""

    def to_level(count: Column) -> Column:
        return F.floor(F.log2(count + 1) * LEVELS_PER_DOUBLING)

    counts = (
        _count_tokens(texts.select(F.lower("text")), counters)
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )
    dense_counts = (
        texts.sparkSession.range(counters).join(counts, "id", "left").fillna(0)
    )
    packed_levels = F.sort_array(
        F.collect_list(F.col("id") * 128 + to_level(F.col("count")))
    )
    return dense_counts.agg(
        F.transform(packed_levels, lambda packed: (packed % 128).cast("tinyint")).alias(
            "levels"
        ),
        (
            to_level(F.least(F.sum("count") * common_fraction, F.lit(MAX_LIST_LENGTH)))
            + 1
        ).alias("common"),
    )


def _compute_signatures(
    lines: pa.Array, levels: np.ndarray, common_level: int, threshold: Fraction
) -> pa.StructArray:
    word_hashes, offsets = _hash_words(lines)
    codes, hashes = pd.factorize(word_hashes, size_hint=len(word_hashes) // 4)
    token_levels = levels[hashes % len(levels)]
    order = np.argsort(
        token_levels.astype(np.uint64) << 64 - LEVEL_BITS | hashes >> LEVEL_BITS
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    hashes = hashes[order]
    token_levels = token_levels[order]

    # A single sort orders each line's tokens rarest first and makes duplicates adjacent.
    keys = np.sort(
        np.repeat(np.arange(len(lines)) << 32, np.diff(offsets)) | ranks[codes]
    )
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    offsets = np.searchsorted(keys, np.arange(len(lines) + 1) << 32)
    tokens = keys.astype(np.int32)
    sizes = np.diff(offsets)
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    prefixes = tokens[concat_ranges(offsets[:-1], prefix_lengths)]
    token_bits = (np.uint64(1) << (hashes >> 32 & 63)).view(np.int64)
    signature = {
        "size": sizes.astype(np.int32),
        "bits": np.bitwise_xor.reduceat(token_bits[tokens], offsets[:-1]),
        "half_bits": np.bitwise_xor.reduceat(
            np.where(hashes >> 38 & 1, token_bits, 0)[tokens], offsets[:-1]
        ),
        "prefix": to_list_array(
            hashes[prefixes].astype(np.int32), lengths_to_offsets(prefix_lengths)
        ),
        "rare": row_sums(
            token_levels[prefixes] < common_level, lengths_to_offsets(prefix_lengths)
        ).astype(np.int32),
    }
    return pa.record_batch(signature).to_struct_array()


def _signature_column(
    lowercase_line: Column, frequencies: DataFrame, threshold: Fraction
) -> Column:
    """Return the signature of a line, which must contain a word. `frequencies` is one row with a byte per counter."""
    table = frequencies.toArrow()
    levels = frequencies.sparkSession.sparkContext.broadcast(
        table["levels"][0].values.to_numpy()
    )
    common_level = table["common"][0].as_py()

    @F.arrow_udf(
        "struct<size: int, bits: bigint, half_bits: bigint, prefix: array<int>, rare: int>"
    )
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_signatures(lines, levels.value, common_level, threshold)
            for lines in text_slices(batches)
        )

    return signature_udf(lowercase_line)


def first_occurrences(
    texts: DataFrame, frequencies: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct line with its `line` id, first occurrence (`place`) and signature."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "content")
    )
    signatures = lines.where(F.col("content").rlike(WORD)).select(
        F.unhex(F.md5("content")).alias("digest"),
        F.struct("doc", "line_no").alias("place"),
        _signature_column(F.lower("content"), frequencies, threshold).alias(
            "signature"
        ),
    )
    distinct_lines = first_per_group(signatures, ["digest"], ["place"])
    return distinct_lines.select(
        F.monotonically_increasing_id().alias("line"), "place", "signature.*"
    )


def _rare_entries(lines: pa.RecordBatch) -> np.ndarray:
    tokens, offsets = flatten_lists(lines["prefix"])
    rare_counts = lines["rare"].to_numpy()
    entries = np.empty(rare_counts.sum(), ENTRY_DTYPE)
    entries["token"], entries["position"] = tokens[
        concat_ranges(offsets[:-1], rare_counts)
    ], concat_ranges(np.zeros_like(rare_counts), rare_counts)
    for name in ("size", "line", "bits", "half_bits"):
        entries[name] = np.repeat(lines[name].to_numpy(), rare_counts)
    return entries


def _pack_entries(chunks: list[np.ndarray], num_buckets: int) -> pa.RecordBatch:
    entries = np.concatenate([np.empty(0, ENTRY_DTYPE), *chunks])
    bucket_ids = entries["token"].astype(np.int64) % num_buckets
    unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
    blocks = to_binary_array(
        entries.take(np.argsort(bucket_ids)).view(np.uint8),
        lengths_to_offsets(counts) * ENTRY_DTYPE.itemsize,
    )
    return pa.record_batch({"bucket": unique_buckets, "entries": blocks})


def _find_partners(entries: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return entries with a candidate match. Sorting by token and size lets each scan stop at the size bound."""
    entries = entries.take(
        np.argsort(entries["token"].astype(np.int64) << 32 | entries["size"])
    )
    token, bits, half_bits = (
        np.ascontiguousarray(entries[name]) for name in ("token", "bits", "half_bits")
    )
    size = entries["size"].astype(np.int64)
    numerator = threshold.numerator
    denominator = threshold.denominator
    suffix_lengths = size - entries["position"]
    token_keys = token.astype(np.int64) << 32
    scan_ends = np.searchsorted(
        token_keys | size,
        token_keys | np.minimum(size * denominator // numerator, 2**31),
        "right",
    )
    has_match = np.zeros(len(entries), bool)
    active, step = np.arange(len(entries)), 1
    while len(active := active[scan_ends[active] > active + step]):
        hamming = np.bitwise_count(bits[active] ^ bits[active + step]).astype(np.int64)
        left = active[numerator * hamming <= (denominator - numerator) * size[active]]
        right, step = left + step, step + 1
        half_xor = half_bits[left] ^ half_bits[right]
        size_sums = size[left] + size[right]
        hamming = np.bitwise_count(half_xor).astype(np.int64) + np.bitwise_count(
            half_xor ^ bits[left] ^ bits[right]
        )
        is_candidate = (denominator + numerator) * hamming <= (
            denominator - numerator
        ) * size_sums
        is_candidate &= (denominator + numerator) * np.minimum(
            suffix_lengths[left], suffix_lengths[right]
        ) >= numerator * size_sums
        has_match[left[is_candidate]] = has_match[right[is_candidate]] = True
    return entries[has_match]


def _filter_prefix_entries(distinct_lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `line`, `position` and `token` of the rare prefix entries that have at least one candidate match."""
    num_buckets = math.ceil(
        (distinct_lines.agg(F.sum("rare")).first()[0] or 1) / BUCKET_ENTRIES
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            chunks.append(_rare_entries(batch))
            if sum(map(len, chunks)) >= PACKED_ENTRIES:
                yield _pack_entries(chunks, num_buckets)
                chunks = []
        yield _pack_entries(chunks, num_buckets)

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        matches = _find_partners(
            flatten_bytes(bucket["entries"].combine_chunks())[0].view(ENTRY_DTYPE),
            threshold,
        )
        return pa.table(
            {
                name: np.ascontiguousarray(matches[name])
                for name in ("line", "position", "token")
            }
        )

    blocks = distinct_lines.drop("place").mapInArrow(
        pack_partition, "bucket long, entries binary"
    )
    return blocks.groupBy("bucket").applyInArrow(
        filter_bucket, "line long, position int, token int"
    )


def find_candidate_entries(distinct_lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the rare-token prefix entries that have a candidate match, plus all common-token prefix entries."""
    entries = distinct_lines.where("rare < size(prefix)").selectExpr(
        "line", "rare", "posexplode(prefix) AS (position, token)"
    )
    return _filter_prefix_entries(distinct_lines, threshold).union(
        entries.where("position >= rare").drop("rare")
    )
