"""Shared ARC and WARC helpers for optional gzip, HTTP messages, digests, and loading files into DataFrames."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.llm.arrays import SLICE_BYTES

MAX_LINE_BYTES = 1 << 20
ROW_OVERHEAD = 512

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")

Parser = Callable[[BinaryIO], Iterator[dict]]


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Other input is all payload."""
    separator = _END_OF_HEAD.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes, in chunks so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def load_archive_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively load matching files as `path` and `content` columns. Spark rejects files larger than 2 GB."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(path).select("path", "content")


def _iter_records(parse: Parser, path: str | None, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        for record in parse(
            gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
        ):
            yield record | {"file": path}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"file": path, "fault": "bad_compression"}


def _batch_records(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += len(record.get("payload", b"")) + ROW_OVERHEAD
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def parse_files(files: DataFrame, parse: Parser, schema: StructType) -> DataFrame:
    """Parse files into one row per record, using streaming decompression and small output batches."""
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from _iter_records(parse, path.as_py(), content.as_py() or b"")

    contents = files.select(
        F.col("path").cast("string"), F.col("content").cast("binary")
    )
    return contents.mapInArrow(
        lambda batches: _batch_records(parse_batches(batches), arrow_schema), schema
    )
