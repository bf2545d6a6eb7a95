"""Pack documents into training sequences so that related documents share a context window.

Each document's bag of tokens is hashed into a vector and projected to a few dimensions. A Hilbert curve
through that space gives a locality-preserving sort key. The documents are concatenated in key order and
split into sequences, so only the last sequence needs padding, and the result does not depend on how the
table is partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_lists,
    flatten_bytes,
    lengths_to_offsets,
)
from offerlake.llm.bpe import Codec, broadcast_vocabulary
from offerlake.llm.frames import clean_text_column
from offerlake.llm.ordering import with_running_total
from offerlake.sources.scratch import materialize

ID_BYTES = 4
KEY_BITS = 60
BUCKETS = 1024
VECTOR_BATCH_SIZE = 2048


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below `2 ** bits` (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in coords.T]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    key = parity = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            key = key << 1 | parity
    return key


class _HilbertCurve:
    """Computes document sort keys. Keys are deterministic for a given seed, so tasks need no shared state."""

    def __init__(self, vocabulary_size: int, dimensions: int, seed: int):
        rng = np.random.default_rng(seed)
        self._bucket_of = rng.integers(BUCKETS, size=vocabulary_size)
        directions = rng.standard_normal((BUCKETS, dimensions))
        self._directions = directions - directions.mean(axis=0)
        self._bits = min(KEY_BITS // dimensions, 30)

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        num_docs = len(offsets) - 1
        bin_indices = (
            np.repeat(np.arange(num_docs) * BUCKETS, np.diff(offsets))
            + self._bucket_of[ids]
        )
        counts = np.bincount(bin_indices, minlength=num_docs * BUCKETS).reshape(
            num_docs, BUCKETS
        )
        # Square roots of relative frequencies form unit vectors, whose projections are approximately normal;
        # tanh makes them closer to uniform.
        points = (
            np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])
            @ self._directions
        )
        return hilbert_keys((np.tanh(points) + 1) / 2 * (2**self._bits - 1), self._bits)


def _encode_documents(
    texts: DataFrame,
    vocabulary: Broadcast,
    separator: int,
    bytes_per_id: int,
    dimensions: int,
    seed: int,
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(**vocabulary.value)
        curve = _HilbertCurve(codec.size, dimensions, seed)
        for batch in batches:
            for row_slice in bounded_slices(pc.binary_length(batch["text"])):
                token_lists = codec.encode(batch["text"][row_slice])
                starts = range(0, len(token_lists), VECTOR_BATCH_SIZE)
                keys = np.concatenate(
                    [
                        curve.keys(
                            *flatten_lists(token_lists.slice(start, VECTOR_BATCH_SIZE))
                        )
                        for start in starts
                    ]
                )
                ids, offsets = flatten_lists(token_lists)
                terminated_ids = np.insert(ids, offsets[1:], separator).astype(
                    f"<u{bytes_per_id}"
                )
                lengths = np.diff(offsets) + 1
                packed = to_binary_array(
                    terminated_ids.view(np.uint8),
                    lengths_to_offsets(lengths) * bytes_per_id,
                )
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "curve_key": keys,
                    "doc_tokens": lengths,
                    "ids": packed,
                }
                yield pa.record_batch(columns)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        encode_partition,
        f"doc_id {id_type}, curve_key long, doc_tokens long, ids binary",
    )


def _widen_ids(ids_col: str, bytes_per_id: int) -> Column:
    @F.arrow_udf("binary")
    def widen(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        return to_binary_array(
            data.view(f"<u{bytes_per_id}").astype(f"<u{ID_BYTES}").view(np.uint8),
            offsets // bytes_per_id * ID_BYTES,
        )

    return F.col(ids_col) if bytes_per_id == ID_BYTES else widen(ids_col)


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    separator: int = 0,
    tokenizer: str | None = None,
    dimensions: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    A document is encoded as its tokens followed by `separator`, `doc_tokens` in total. A piece holds `length`
    tokens from index `start`, as little-endian unsigned 32-bit `ids`, and begins at `offset` in `sequence_id`.
    Sequences are numbered from 0 in Hilbert curve order, and `curve_key` is the document's Hilbert index.

    A null text is treated as empty and yields only the separator; a long text spans multiple sequences. Ties
    on `curve_key` are broken by id, nulls first, so that even a large group of duplicates is spread across
    tasks. Rows are not deduplicated. Other columns are ignored, and an empty table yields no pieces.
    """
    if sequence_length < 1 or not 1 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions between 1 and {KEY_BITS}"
        )
    texts = docs.select(
        F.col(id_col).alias("doc_id"), clean_text_column(text_col).alias("text")
    )
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)
    # Until documents are split into pieces, token ids are stored and shuffled in two bytes each if they fit.
    bytes_per_id = (
        2 if max(len(vocabulary.value["tokens"]) - 1, separator) < 1 << 16 else ID_BYTES
    )
    encoded = materialize(
        _encode_documents(
            texts, vocabulary, separator, bytes_per_id, dimensions, seed
        ).withColumns(
            {"ids_hash": F.xxhash64("ids"), "serial": F.monotonically_increasing_id()}
        )
    )
    # Sort only the keys and lengths, so the tokens are shuffled just once, in the join with their positions.
    order_by = ["curve_key", "doc_id", "ids_hash", "serial"]
    positions = with_running_total(
        encoded.drop("ids"), order_by, "doc_tokens", "position"
    ).select("serial", "position")

    seq_len_sql = f"{sequence_length}L"
    sequence_ids = F.expr(
        f"sequence(position DIV {seq_len_sql}, (position + doc_tokens - 1) DIV {seq_len_sql})"
    )
    return (
        encoded.join(positions, "serial")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .withColumn(
            "start", F.expr(f"greatest(sequence_id * {seq_len_sql} - position, 0)")
        )
        .withColumn(
            "length",
            F.expr(
                f"least((sequence_id + 1) * {seq_len_sql} - position, doc_tokens) - start"
            ),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(position + start) % {seq_len_sql} AS offset",
            "curve_key",
            f"substring(ids, int(start * {bytes_per_id} + 1), int(length * {bytes_per_id})) AS ids",
        )
        .withColumn("ids", _widen_ids("ids", bytes_per_id))
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, unpadded `n_tokens`, and `pieces` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids,
            sequence_length * ID_BYTES,
            F.lit(pad.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
