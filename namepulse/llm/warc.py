"""Build WARC records from pages, and read and write ``.warc.gz`` files.

A record is a row with two binary columns. ``head`` holds the exact bytes before the payload: the
WARC header and, for HTTP messages, the HTTP header. ``payload`` holds the remaining content.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.llm import files
from namepulse.llm.frames import get_shuffle_partitions
from namepulse.sources.location import StoragePath
from namepulse.sources.workspace import ship_package

FILE_BYTES = 2**30

# Constants defined by the WARC 1.1 standard and RFC 4648.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_TERMINATOR = b"\r\n\r\n"

_RECORDS_SCHEMA = "head binary, payload binary"
_BATCH_BYTES = 4 * 2**20
_CONTENT_LENGTH_PATTERN = re.compile(rb"^content-length:[ \t]*(\d+)", re.I | re.M)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.I | re.M
)


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the Base32 encoding used in WARC headers."""
    groups = [F.conv(F.substring(sha1, 1 + 10 * part, 10), 16, 32) for part in range(4)]
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET)


def record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID, so that a retried task writes the same records."""
    digest = F.sha2(F.to_json(F.array(*(part.cast("string") for part in parts))), 256)
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(start_line), *lines),
        F.lit(_RECORD_TERMINATOR.decode()),
    )


def build_page_header(
    warc_record_id: Column,
    page_id: Column,
    url: Column,
    date: Column,
    payload_length: Column,
    sha1: Column,
    original_id: Column,
) -> Column:
    """Build ``head`` for an HTML response record, or a revisit if ``original_id`` is not null.

    Line breaks in the URL are percent-encoded, and a null URL becomes ``about:blank``.
    """
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": payload_length,
    }
    http_header = _format_header_block("HTTP/1.1 200 OK", http_fields)
    is_revisit = original_id.isNotNull()
    target_uri = F.coalesce(url, F.lit("about:blank"))
    target_uri = F.replace(
        F.replace(target_uri, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_to_base32(sha1)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_length).cast("long"),
    }
    return F.concat(_format_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )


def field(head: Column, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing."""
    header = F.substring_index(head.cast("string"), _RECORD_TERMINATOR.decode(), 1)
    value = F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def write_files(
    records: DataFrame, path: str, file_bytes: int = FILE_BYTES, level: int = 3
) -> None:
    """Write ``.warc.gz`` files with one gzip member per record, then a ``_manifest`` of the files.

    A null ``payload`` is written as empty, and rows with a null ``head`` are skipped.
    """
    root = StoragePath(records.sparkSession, path).make_folder()
    output_dir = root.qualified()
    ship_package(records.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(record.as_py(), level, wbits=31)
            for batch in batches
            for record in batch[0]
        )
        for file_index, first_member in enumerate(members):
            file_name = files.task_attempt_file_name(file_index, "warc.gz")
            with files.create(f"{output_dir}/{file_name}") as file:
                for record_count, member in enumerate(
                    chain([first_member], members), start=1
                ):
                    file.write(member)
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    record = F.concat(
        "head", F.coalesce("payload", F.lit(b"")), F.lit(_RECORD_TERMINATOR)
    )
    serialized_df = records.filter(F.col("head").isNotNull()).select(record)
    manifest_df = serialized_df.mapInArrow(write_partition, "file string, records long")
    manifest_df.write.parquet((root / "_manifest" / "files").path)


def parse(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload. Raise ValueError on malformed or truncated input."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        lines = [line]
        while line and line != b"\r\n":
            lines.append(line := stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        content = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        ):
            raise ValueError(
                f"the record {header[:200]!r} does not have the length it states"
            )
        http_end = (
            content.find(_RECORD_TERMINATOR)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else -1
        )
        payload_start = 0 if http_end < 0 else http_end + len(_RECORD_TERMINATOR)
        yield header + content[:payload_start], content[payload_start:]


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory's manifest, or all its ``.warc[.gz]`` files if it has none.

    Files are streamed, so a task buffers a few megabytes or one record, whichever is larger.
    """
    ship_package(spark)
    root = StoragePath(spark, path)
    manifest_path = root / "_manifest" / "files"
    if manifest_path.exists():
        manifest_df = spark.read.schema("file string").parquet(manifest_path.path)
        paths_df = manifest_df.select(F.concat(F.lit(f"{root.qualified()}/"), "file"))
    else:
        file_reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.{warc,warc.gz}"
        )
        escaped_path = F.replace(F.col("path"), F.lit("+"), F.lit("%2B"))
        paths_df = file_reader.load(root.path).select(F.url_decode(escaped_path))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            with files.open_seekable(uri) as file:
                stream = io.BufferedReader(file, 2**20)
                records = parse(
                    gzip.GzipFile(fileobj=stream) if uri.endswith(".gz") else stream
                )
                for first_record in records:
                    batch, batch_bytes = [], 0
                    for head, payload in chain([first_record], records):
                        batch.append((head, payload))
                        if (
                            batch_bytes := batch_bytes + len(head) + len(payload)
                        ) >= _BATCH_BYTES:
                            break
                    columns = [pa.array(values, pa.binary()) for values in zip(*batch)]
                    yield pa.record_batch(columns, names=["head", "payload"])

    return paths_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )
