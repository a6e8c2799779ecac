"""A content-addressed web archive: payloads are deduplicated by SHA-256, headers kept verbatim.

``payloads`` is bucketed by address, so restoring records shuffles only their headers. Payloads are
deduplicated map-side before their only shuffle, so even a page with a billion duplicates shuffles
at most one copy per task. ``archive.json`` is written last and marks the archive as complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.llm import warc
from namepulse.llm.frames import (
    bytes_or_empty,
    quoted_col,
    id_rank,
    get_shuffle_partitions,
)
from namepulse.operators.skew import HotKeys
from namepulse.sources.location import StoragePath
from namepulse.sources.workspace import Workspace

_HEADERS_SCHEMA = "head binary, address string"
_PAYLOADS_SCHEMA = "address string, payload binary"


def _address(payload: Column) -> Column:
    """Return the payload's SHA-256, or null for an empty payload, which needs no storage."""
    return F.when(F.length(payload) > 0, F.sha2(payload, 256))


def _validate_payload(payload: Column, is_valid: Column, error_message: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"{error_message}: "), "address"))
    return F.when(is_valid, payload).otherwise(error).alias("payload")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external bucketed table. Drop it on exit, keeping its files."""
    table_name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class ContentArchive:
    """A write-once archive at ``path``. Existing data is never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)

    def _write(self, headers: DataFrame, payloads: DataFrame) -> ContentArchive:
        payload = F.col("payload")
        num_buckets = get_shuffle_partitions(self.spark)
        headers.write.option("compression", "zstd").parquet((self.root / "heads").path)
        # Guard against hash collisions: duplicates must also match on an independent checksum.
        checksum = F.xxhash64(payload)
        distinct_payloads = (
            payloads.filter(F.length(payload) > 0)
            .groupBy(F.sha2(payload, 256).alias("address"))
            .agg(
                _validate_payload(
                    F.first(payload),
                    F.min(checksum) == F.max(checksum),
                    "digest collision",
                )
            )
        )
        with _temporary_table(self.spark) as table:
            writer = distinct_payloads.write.bucketBy(num_buckets, "address").option(
                "compression", "zstd"
            )
            writer.saveAsTable(
                table, "parquet", path=(self.root / "payloads").qualified()
            )
        (self.root / "archive.json").publish_json({"buckets": num_buckets})
        return self

    def store(self, records: DataFrame) -> ContentArchive:
        """Archive rows with ``head`` and ``payload`` columns, e.g. from ``warc.read_files``.

        Null payloads are treated as empty, duplicate records are kept, and other columns ignored.
        """
        headers = records.select("head", _address(F.col("payload")).alias("address"))
        return self._write(headers, records.select("payload"))

    def store_pages(
        self,
        pages: DataFrame,
        date: Column,
        min_revisit_bytes: int = 0,
        page_id: str = "page_id",
        url: str = "url",
        html: str = "html",
    ) -> ContentArchive:
        """Archive one record per page, with ``date`` as its ISO 8601 WARC-Date.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        smallest id becomes a response record and the rest become revisit records. This also applies
        to duplicate rows. A null ``html`` is treated as empty, null ids sort last, and empty input
        produces an empty archive.
        """
        payload = bytes_or_empty(html)
        page_metadata = pages.select(
            quoted_col(page_id).cast("long").alias("page_id"),
            quoted_col(url).alias("url"),
            date.alias("date"),
            F.length(payload).alias("length"),
            F.sha2(payload, 256).alias("sha256"),
            F.sha1(payload).alias("sha1"),
            F.monotonically_increasing_id().alias("row"),
        )
        page_metadata, metrics = Workspace(self.spark, "pages").save_measured(
            page_metadata, rows=F.count("*")
        )
        id_columns = [F.col(name) for name in ("page_id", "url", "date", "sha256")]
        sort_key = F.struct(
            id_rank("page_id"), warc.record_id(*id_columns).alias("id"), "row"
        )
        originals = page_metadata.groupBy("sha256").agg(
            F.min(sort_key).alias("original")
        )
        hot_keys = HotKeys.find(page_metadata, "sha256", metrics.get("rows", 0))
        is_revisit = (F.col("original.row") != F.col("row")) & (
            F.col("length") >= min_revisit_bytes
        )
        revisit_id = warc.record_id(*id_columns, F.lit("revisit"))
        header = warc.build_page_header(
            F.when(is_revisit, revisit_id).otherwise(warc.record_id(*id_columns)),
            *(F.col(name) for name in ("page_id", "url", "date", "length", "sha1")),
            F.when(is_revisit, F.col("original.id")),
        )
        address = F.when(~is_revisit & (F.col("length") > 0), F.col("sha256"))
        headers = hot_keys.join(page_metadata, originals, ["sha256"], ["row"]).select(
            header.alias("head"), address.alias("address")
        )
        return self._write(headers, pages.select(payload.alias("payload")))

    def payloads(self) -> DataFrame:
        """Return each stored ``payload`` with its ``address``, without verifying checksums."""
        num_buckets = (self.root / "archive.json").read_json()["buckets"]
        location = (self.root / "payloads").qualified().replace("'", r"\'")
        with _temporary_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_PAYLOADS_SCHEMA}) USING parquet "
                f"CLUSTERED BY (address) INTO {int(num_buckets)} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table).select("address", "payload")

    def records(self) -> DataFrame:
        """Restore each ``head`` and ``payload``. A missing or corrupt payload fails the job."""
        payloads = self.payloads()
        headers = self.spark.read.schema(_HEADERS_SCHEMA).parquet(
            (self.root / "heads").path
        )
        headers_with_payload = headers.filter(F.col("address").isNotNull())
        hot_keys = HotKeys.find(headers_with_payload, "address")
        is_hot = hot_keys.contain("address")
        joined = headers_with_payload.filter(~is_hot).join(payloads, "address", "left")
        if hot_keys.hashes:
            hot_joined = hot_keys.join(
                headers_with_payload.filter(is_hot),
                payloads.filter(is_hot),
                ["address"],
                ["head"],
                "left",
            )
            joined = joined.unionByName(hot_joined)
        digest_matches = F.sha2("payload", 256) == F.col("address")
        restored = joined.select(
            "head",
            _validate_payload(F.col("payload"), digest_matches, "damaged payload"),
        )
        empty_records = headers.filter(F.col("address").isNull()).select(
            "head", F.lit(b"").alias("payload")
        )
        return restored.union(empty_records)


def describe_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by ``store_pages``, resolving revisits.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload. For a revisit, they come
    from the response whose page id is in ``refers_to``, and are null if that response is missing.
    """
    header, payload = F.col("head"), F.col("payload")
    parsed = records.select(
        warc.field(header, "WARC-Page-ID").cast("long").alias("page_id"),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("sha1"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.field(header, "WARC-Record-ID").alias("record_id"),
        warc.field(header, "WARC-Refers-To").alias("original_id"),
    )
    is_revisit = F.col("record_type") == "revisit"
    parsed, metrics = Workspace(records.sparkSession, "records").save_measured(
        parsed, revisits=F.count_if(is_revisit)
    )
    responses = parsed.filter(~is_revisit)
    originals = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "sha1",
    )
    revisits = parsed.filter(is_revisit).drop("payload_bytes", "sha1")
    hot_keys = HotKeys.find(revisits, "original_id", metrics.get("revisits", 0))
    resolved = hot_keys.join(
        revisits, originals, ["original_id"], ["record_id"], "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        warc.sha1_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
