import base64
import gzip
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from namepulse.llm import warc
from namepulse.llm.content_archive import ContentArchive, describe_pages
from tests.llm.corpus import to_multiset, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2025-01-01T00:00:00Z"
# Synthetic payload that mimics the boundary between two WARC records.
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_expected_record(page_id, html, record_type, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


def test_pages_round_trip_through_warc_with_duplicates_as_revisits(
    spark, tmp_path, any_skew
):
    large_html = "<p>long</p>" * 500_000
    rows = [
        (5, "http://a/\r\nWARC-Type: x", EMBEDDED_WARC_HEADER),
        (3, None, EMBEDDED_WARC_HEADER),
        (None, "u", EMBEDDED_WARC_HEADER),
        (8, "u", large_html),
    ]
    rows += [(2, "u", None), (1, "u", ""), (7, "u", "twice"), (7, "u", "twice")]
    rows += [(page_id, "u", EMBEDDED_WARC_HEADER) for page_id in range(10, 15)]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    archive = ContentArchive(spark, str(tmp_path / "archive")).store_pages(
        pages_df, F.lit(DATE)
    )
    warc.write_files(archive.records(), str(tmp_path / "files"), file_bytes=1000)
    actual = describe_pages(warc.read_files(spark, str(tmp_path / "files"))).collect()
    expected = [
        make_expected_record(page_id, EMBEDDED_WARC_HEADER, "revisit", 3)
        for page_id in (5, None, *range(10, 15))
    ]
    expected += [
        make_expected_record(3, EMBEDDED_WARC_HEADER, "response"),
        make_expected_record(8, large_html, "response"),
    ]
    expected += [
        make_expected_record(1, "", "response"),
        make_expected_record(2, None, "revisit", 1),
    ]
    expected += [
        make_expected_record(7, "twice", "response"),
        make_expected_record(7, "twice", "revisit", 7),
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert archive.payloads().count() == 3


def test_archive_can_skip_dedup_of_small_payloads_and_handles_empty_input(
    spark, tmp_path
):
    pages_df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], PAGES_SCHEMA)
    small_archive = ContentArchive(spark, str(tmp_path / "small")).store_pages(
        pages_df, F.lit(DATE), 3
    )
    assert [
        row.record_type for row in describe_pages(small_archive.records()).collect()
    ] == ["response"] * 2
    empty_archive = ContentArchive(spark, str(tmp_path / "empty")).store_pages(
        pages_df.limit(0), F.lit(DATE)
    )
    warc.write_files(empty_archive.records(), str(tmp_path / "files"))
    assert describe_pages(warc.read_files(spark, str(tmp_path / "files"))).count() == 0


def foreign(record_type, content_type, content):
    header = (
        f"WARC/1.0\r\nwarc-type:  {record_type}\r\ncontent-type: {content_type}\r\n"
    )
    return (
        f"{header}content-length:{len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


def test_archive_restores_external_records_exactly_and_rejects_corrupt_payloads(
    spark, tmp_path, any_skew
):
    body = bytes(range(256))
    records = [
        foreign(
            "response", "application/http", b"HTTP/1.0 200 \xff%d\r\n\r\n" % i + body
        )
        for i in range(6)
    ]
    records += [
        foreign("resource", "image/png", b"other"),
        foreign("warcinfo", "text/plain", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b+c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:4]))
    )
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records[4:]))
    ContentArchive(spark, str(tmp_path / "archive")).store(
        warc.read_files(spark, str(tmp_path / "in"))
    )
    reopened = ContentArchive(spark, str(tmp_path / "archive"))
    restored = [
        bytes(row.head + row.payload) + b"\r\n\r\n"
        for row in reopened.records().collect()
    ]
    assert sorted(restored) == sorted(records)
    assert reopened.payloads().count() == 2
    # Overwrite the stored payloads to simulate corruption.
    for file in (tmp_path / "archive" / "payloads").glob("*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            table.set_column(1, "payload", pa.array([b"x"] * len(table), pa.binary())),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged payload"):
        reopened.records().collect()


def test_parse_rejects_truncated_file():
    with pytest.raises(ValueError, match="length"):
        list(warc.parse(io.BytesIO(foreign("resource", "text/plain", b"content")[:-6])))
