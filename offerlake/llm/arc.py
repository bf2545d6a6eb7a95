"""Read legacy ARC web archives and convert them to WARC.

An ARC record is one header line followed by a content block of the declared length. The header fields
depend on the version declared in the file's first record, its `filedesc`. ARC has no record identifiers,
types or digests, so the conversion derives them deterministically.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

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
from offerlake.llm.joins import broadcast_if_small, salted_join
from offerlake.llm.warc import write_warc
from offerlake.sources.scratch import materialize

# The fields of a header line, by version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "mime_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "mime_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
ARC_RECORD = """file string, offset long, version int, url string, ip_address string, date timestamp,
    mime_type string, status int, checksum string, location string, http_head binary, payload binary,
    payload_bytes long, payload_digest string, fault string"""

_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")


def _parse_date(digits: str) -> datetime:
    """Parse a 14-digit UTC timestamp. Some early crawlers omitted the seconds or added fractional seconds."""
    if not re.fullmatch("[0-9]{12,17}", digits):
        raise ValueError(f"{digits} is no archive date")
    digits = digits.ljust(14, "0")
    return datetime(
        int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2)), tzinfo=UTC
    )


def _parse_header(line: bytes, version: int | None) -> dict | None:
    """Parse a header line, or return None if malformed. Splits from the right since old URLs may contain spaces."""
    text = line.rstrip(b"\r\n").decode(errors="replace")
    for candidate in (
        [version] if version and not text.startswith("filedesc:") else (2, 1)
    ):
        names = HEADER_FIELDS[candidate]
        try:
            fields = dict(zip(names, text.rsplit(" ", len(names) - 1), strict=True))
            if re.fullmatch("[0-9]{1,18}", fields["length"]):
                header = {name: value for name, value in fields.items() if value != "-"}
                return header | {
                    "version": candidate,
                    "date": _parse_date(fields["date"]),
                    "length": int(fields["length"]),
                }
        except ValueError:
            continue
    return None


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    version, resyncing = None, False
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        if (header := _parse_header(line, version)) is None:
            if not resyncing:
                yield {"offset": offset, "fault": "bad_header"}
            resyncing = True
            continue
        block = read_up_to(stream, header["length"])
        is_filedesc = header.get("url", "").startswith("filedesc:")
        # Writers disagree on whether the length of a filedesc includes its trailing newline.
        resyncing = (
            len(block) < header["length"]
            or not is_filedesc
            and stream.read(1) not in b"\r\n"
        )
        if resyncing:
            yield {"offset": offset, "url": header.get("url"), "fault": "bad_length"}
            stream.seek(offset + len(line))
            continue
        if is_filedesc:
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2], header["version"])
        http_head, payload = split_http(block)
        status = (
            match[1]
            if (match := _STATUS_LINE.match(http_head))
            else header.get("status", "").encode()
        )
        yield header | {
            "offset": offset,
            "status": int(status) if status.isdigit() and len(status) == 3 else None,
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }


def load_arc_files(spark: SparkSession, path: str) -> DataFrame:
    return load_archive_files(spark, path, "*.{arc,arc.gz}")


def read_arc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped files, given as `path` and `content`, into one `ARC_RECORD` row per record.

    `offset` counts uncompressed bytes, and a field written as `-` is null. Corrupt data never fails the job.
    It produces a row whose `fault` is `bad_header` or `bad_length`, after which parsing resumes at the next
    header line, or `bad_compression`, which skips the rest of the file. A null or empty file has no records.
    """
    fields = [
        field
        for field in StructType.fromDDL(ARC_RECORD)
        if payloads or field.name != "payload"
    ]
    return parse_files(files, parse_arc, StructType(fields))


def _record_id() -> Column:
    """Return the name-based UUID (version 5) of `file#offset`."""
    name = F.concat_ws("#", "file", F.col("offset").cast("string"))
    hex_digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    uuid_hex = F.overlay(
        F.overlay(F.substring(hex_digest, 1, 32), F.lit("5"), 13), variant, 17
    )
    return F.regexp_replace(
        uuid_hex, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _with_warc_headers(records: DataFrame) -> DataFrame:
    record_type = (
        F.when(F.col("fault").isNotNull(), "metadata")
        .when(F.col("url").startswith("filedesc:"), "warcinfo")
        .when((F.length("http_head") > 0) | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    return records.withColumns(
        {
            "record_id": _record_id(),
            "record_type": record_type,
            "target_uri": F.col("url"),
        }
    )


def to_warc_records(
    files: DataFrame,
    precedence: Column | None = None,
    min_revisit_bytes: int | None = 0,
) -> DataFrame:
    """Convert ARC files to records with the schema that `write_warc` expects.

    A filedesc becomes `warcinfo`, an HTTP or DNS capture `response`, and anything else `resource`. Corrupt
    data is reported in a `metadata` record. HTTP captures with payloads of at least `min_revisit_bytes` are
    deduplicated by digest: the first by `precedence` stays a response, and the others become `revisit` records
    that refer to it and keep only their HTTP headers. Pass None to disable deduplication. `precedence` is an
    expression over the columns of `read_arc` except `payload`, by default the date; ties are broken by record
    id. A file listed twice is converted twice, with the same ids. Columns other than `path` and `content`
    are ignored.

    Originals are selected in a separate pass, which keeps one small row per digest in each task.
    """
    records = _with_warc_headers(read_arc(files))
    precedence = F.col("date") if precedence is None else precedence
    capture = F.struct(
        precedence.alias("precedence"), "record_id", "target_uri", "date"
    )
    if min_revisit_bytes is None:
        records = records.withColumn("original", capture)
    else:
        dedupe_digest = F.expr(
            f"IF(length(http_head) > 0 AND payload_bytes >= {min_revisit_bytes:d}, payload_digest, NULL)"
        )
        candidates = (
            _with_warc_headers(read_arc(files, payloads=False))
            .withColumn("digest", dedupe_digest)
            .dropna(subset="digest")
        )
        groups = candidates.groupBy("digest").agg(
            F.count("*").alias("count"), F.min(capture).alias("original")
        )
        duplicates = materialize(groups.filter("count > 1"))
        # Records ineligible for deduplication use their own id as the join key to avoid skew from null keys.
        keyed = records.withColumn("digest", F.coalesce(dedupe_digest, "record_id"))
        originals = broadcast_if_small(
            duplicates, 256 + F.octet_length(F.to_json("original"))
        )
        records = salted_join(
            keyed,
            originals.drop("count"),
            ["digest"],
            ["record_id"],
            "left",
            sizes=duplicates,
        )

    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    fault_payload = F.format_string(
        "fault: %s\r\nfile: %s\r\noffset: %s\r\n", "fault", "file", "offset"
    ).cast("binary")
    content_type = (
        F.when(F.col("fault").isNotNull(), "application/warc-fields")
        .when(F.length("http_head") > 0, "application/http; msgtype=response")
        .otherwise(F.col("mime_type"))
    )
    return records.select(
        F.when(is_revisit, "revisit")
        .otherwise(F.col("record_type"))
        .alias("record_type"),
        "record_id",
        "date",
        "target_uri",
        F.nullif("ip_address", F.lit("0.0.0.0")).alias("ip_address"),
        content_type.alias("content_type"),
        "payload_digest",
        F.when(is_revisit, F.col("original.record_id")).alias("refers_to"),
        F.when(is_revisit, F.col("original.target_uri")).alias("refers_to_uri"),
        F.when(is_revisit, F.col("original.date")).alias("refers_to_date"),
        "http_head",
        F.when(F.col("fault").isNotNull(), fault_payload)
        .when(~is_revisit, F.col("payload"))
        .alias("payload"),
    )


def convert_arc_to_warc(
    files: DataFrame,
    path: str,
    precedence: Column | None = None,
    min_revisit_bytes: int | None = 0,
) -> DataFrame:
    """Write the output of `to_warc_records` to the new directory `path`, and return the list of files written."""
    return write_warc(to_warc_records(files, precedence, min_revisit_bytes), path)
