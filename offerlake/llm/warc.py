"""Writing and reading WARC 1.1 archives, with one gzip member per record so that readers can seek."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, takewhile
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.llm.archive_bytes import (
    MAX_LINE_BYTES,
    load_archive_files,
    parse_files,
    read_up_to,
    sha1_base32,
    split_http,
)
from offerlake.sources.filesystem import Folder

# Maps column names to WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
DATES = ("date", "refers_to_date")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_RECORD = """file string, offset long, record_type string, record_id string, date timestamp, target_uri string,
    ip_address string, content_type string, payload_digest string, refers_to string, refers_to_uri string,
    refers_to_date timestamp, http_head binary, payload binary, fault string"""

FILE_BYTES = 128 << 20
MANIFEST = "_manifest"


def _header_lines() -> Column:
    """Build a record's WARC headers from its columns. CR and LF are stripped to prevent header injection."""

    def format_timestamp(timestamp: Column) -> Column:
        utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
            secs=F.unix_seconds(timestamp)
        )
        return F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z"))

    values = {name: F.col(name) for name in HEADERS} | {
        "date": format_timestamp(F.coalesce("date", F.timestamp_seconds(F.lit(0)))),
        "refers_to_date": format_timestamp(F.col("refers_to_date")),
        "target_uri": F.when(
            F.col("record_type") != "warcinfo",
            F.coalesce("target_uri", F.lit("about:blank")),
        ),
        "payload_digest": F.concat(F.lit("sha1:"), "payload_digest"),
    }
    for name in ("target_uri", "refers_to_uri"):
        values[name] = F.replace(values[name], F.lit(" "), F.lit("%20"))
    lines = [
        F.concat(F.lit(f"{HEADERS[name]}: "), F.translate(value, "\r\n", ""))
        for name, value in values.items()
    ]
    profile = F.when(
        F.col("record_type") == "revisit", f"WARC-Profile: {REVISIT_PROFILE}"
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, profile)


def _iter_gzip_members(
    batches: Iterator[pa.RecordBatch], compression_level: int
) -> Iterator[bytes]:
    for batch in batches:
        for lines, content in zip(batch["lines"], batch["block"], strict=True):
            block = content.as_py()
            header = f"{lines}\r\nWARC-Block-Digest: sha1:{sha1_base32(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
            yield gzip.compress(
                b"".join([header.encode(), block, b"\r\n\r\n"]),
                compression_level,
                mtime=0,
            )


def write_warc(
    records: DataFrame,
    path: str,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write rows with the `HEADERS` columns, `http_head` and `payload` as WARC files in a new directory.

    Returns a manifest of each `file` with its `records` and `bytes`, which is also saved in the directory as
    `_manifest` once all files are complete. Each task writes hidden temporary files of about `file_bytes`
    and renames them deterministically by partition id, so a retried task overwrites its own output.

    Headers for null columns are omitted, except that `date` defaults to the Unix epoch and `target_uri` to
    `about:blank`. A null `http_head` or `payload` is treated as empty. Every row is written, and empty input
    produces no archive files.
    """
    folder = Folder(records.sparkSession, path)
    if folder.exists():
        raise FileExistsError(
            f"{path} exists; archives are only written into a new folder"
        )
    uri = quote(folder.root, safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        members = _iter_gzip_members(batches, compression_level)
        filenames = (
            f"part-{TaskContext.get().partitionId():05d}-{index:03d}.warc.gz"
            for index in count()
        )
        for first_member, name in zip(members, filenames, strict=False):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            n_records = 0
            n_bytes = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {"file": [name], "records": [n_records], "bytes": [n_bytes]}
            )
        # Delete stale files: a failed task attempt may have read its rows in another order and written more files.
        for name in takewhile(
            lambda filename: fs.get_file_info(f"{root}/{filename}").type
            == FileType.File,
            filenames,
        ):
            fs.delete_file(f"{root}/{name}")

    block = F.concat(
        F.coalesce("http_head", F.lit(b"")), F.coalesce("payload", F.lit(b""))
    )
    serialized = records.select(_header_lines().alias("lines"), block.alias("block"))
    manifest = serialized.mapInArrow(
        write_partition, "file string, records long, bytes long"
    )
    manifest.write.parquet(folder.path(MANIFEST))
    return records.sparkSession.read.schema(manifest.schema).parquet(
        folder.path(f"{MANIFEST}/part-*")
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    except (ValueError, OverflowError):
        return None


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the blank line, keyed by lowercase name. An indented line continues the previous header."""
    fields, name = {}, None
    while (
        line := stream.readline(MAX_LINE_BYTES).rstrip(b"\r\n").decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip()
    return fields


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        fields = _read_headers(stream) if line.startswith(b"WARC/") else {}
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            if not resyncing:
                yield {"offset": offset, "fault": "bad_header"}
            resyncing = True
            continue
        resyncing = False
        length = int(fields["content-length"])
        block = read_up_to(stream, length)
        record = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        head, payload = (
            split_http(block)
            if "application/http" in (record["content_type"] or "")
            else (b"", block)
        )
        expected_digest = re.fullmatch(
            "sha1:([A-Z2-7]{32})", fields.get("warc-block-digest", "")
        )
        is_corrupt = expected_digest and expected_digest[1] != sha1_base32(block)
        yield record | {name: _parse_timestamp(record[name]) for name in DATES} | {
            "offset": offset,
            "payload_digest": record["payload_digest"]
            and record["payload_digest"].removeprefix("sha1:"),
            "http_head": head,
            "payload": payload,
            "fault": (
                "bad_length"
                if len(block) < length
                else "bad_digest" if is_corrupt else None
            ),
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under a directory, returning one `WARC_RECORD` row per record.

    Block digests are verified. Corrupt data never fails the job but sets `fault` to `bad_header`, `bad_length`,
    `bad_digest` or `bad_compression`. Missing or unparseable headers are returned as null.
    """
    return parse_files(
        load_archive_files(spark, path, "*.{warc,warc.gz}"),
        parse_warc,
        StructType.fromDDL(WARC_RECORD),
    )
