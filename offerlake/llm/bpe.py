"""Byte-level BPE encoding and decoding of DataFrames, with token ids that match the `tokenizers` library.

Both are narrow transformations with no shuffle. A task processes a few megabytes of text at a time, applies
merges once per distinct piece (see `merge_tree`), and reuses the result for all of its occurrences.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    flatten_lists,
    flatten_bytes,
    text_slices,
)
from offerlake.llm.frames import clean_text_column
from offerlake.llm.merge_tree import TOMBSTONE, MergeTable
from offerlake.llm.pretokenizer import Pretokenizer

DEFAULT_FILE = "byte_bpe_50k.json"


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its tokenizer character: printable bytes to themselves, the others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a tokenizer file, by default the one in `TOKENIZER_DIR`, and broadcast it as `Codec` arguments.

    Only the driver needs the file, and its size bounds the size of the broadcast.
    """
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
    )
    _require_plain_byte_level(spec)
    vocab = spec["model"]["vocab"]
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    specials = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    tokens = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in vocab.items()
        if id_ not in specials.values()
    }
    tokens |= {id_: content for content, id_ in specials.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    return spark.sparkContext.broadcast(
        {
            "tokens": [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)],
            "byte_ids": np.array([vocab[char] for char in char_to_byte], np.int32),
            "merges": np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3),
            "specials": specials,
        }
    )


class Codec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(
        self,
        tokens: list[bytes],
        byte_ids: np.ndarray,
        merges: np.ndarray,
        specials: dict[bytes, int],
    ):
        self.size = len(tokens)
        self._tokens = pa.array([*tokens, b""], pa.binary())
        self._byte_ids = byte_ids
        self._specials = specials
        self._merges = MergeTable(merges)
        self._pretokenizer = Pretokenizer(specials)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        symbols = self._byte_ids[data]
        for content, id_ in self._specials.items():
            if (piece_index := pc.index(pieces, content).as_py()) >= 0:
                symbols[offsets[piece_index] : offsets[piece_index + 1]] = TOMBSTONE
                symbols[offsets[piece_index]] = id_
        return to_list_array(*self._merges.apply(symbols, offsets))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = self._pretokenizer.cuts(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = flatten_lists(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(ids, piece_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > self.size), self.size, ids))
        )
        byte_strings = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def encode_texts(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column with each text's token ids, without inserting special tokens, truncating or padding.

    Special tokens that appear in the text map to their ids. Null text is treated as empty and has no ids.
    Rows are encoded independently, so duplicates are preserved. An existing `ids` column is replaced.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(**vocabulary.value).encode, text_slices(batches))

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call and encode the texts twice.
    return docs.withColumn(
        "ids", encode.asNondeterministic()(clean_text_column(text_col))
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add a `decoded` column with the text decoded from the token ids, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 bytes
    become U+FFFD. An existing `decoded` column is replaced.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(**vocabulary.value)
        for id_lists in batches:
            for row_slice in bounded_slices(pc.list_value_length(id_lists), 1 << 20):
                yield codec.decode(id_lists[row_slice])

    return df.withColumn("decoded", decode(F.col(ids_col).cast("array<int>")))
