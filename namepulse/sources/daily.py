"""The stored counts table, partitioned by the UTC date of ``emitted_at``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.functions.times import parse_count_time, utc_day
from namepulse.schemas import INDEXED_COUNTS_SCHEMA, TABLE_SCHEMAS
from namepulse.settings import COUNTS_TOPIC
from namepulse.sources.location import StoragePath, escape_glob
from namepulse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_day(counts: DataFrame) -> DataFrame:
    """Add the ``day`` partition column, which is null for records without ``emitted_at``."""
    return counts.withColumn("day", utc_day("emitted_at"))


def index_name(day: Column | str = "day") -> Column:
    """The name under which dashboards know a day, like ``entity-counts-2025.03.01``."""
    return F.concat(F.lit(f"{COUNTS_TOPIC}-"), F.date_format(day, "yyyy.MM.dd"))


def is_daily_total() -> Column:
    """Return a predicate matching rows that are daily rollups of an entity's expired records."""
    return F.col("day").isNotNull() & F.col("emitted_at").isNull()


def write_counts(counts: DataFrame, path: str) -> None:
    """Append records to the day partitions under ``path``."""
    rebalanced_df = with_day(counts).hint("rebalance", "day")
    rebalanced_df.write.mode("append").partitionBy("day").parquet(path)


def read_counts(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the counts under ``path``, optionally filtered to those emitted in ``[start, end)``.

    ``path`` may hold day partitions, a compacted or merged table, or an unpartitioned export.
    Partitions outside the range are pruned. Raw window timestamps stored by the indexing job are
    parsed, so every report works on every layout. Expired days are returned as daily totals
    (see ``DailyStore``); a range that starts or ends partway through one raises ``ValueError``.
    """
    store = DailyStore(spark, path)
    versioned = VersionedTable(spark, path)
    expired_days = store.expired_days()
    for bound in (bound.astimezone(UTC) for bound in (start, end) if bound is not None):
        if bound.date() in expired_days and bound.time() != time.min:
            raise ValueError(
                f"{bound.date()} has expired and can only be read as a whole day"
            )
    if expired_days:
        counts = store.read()
    else:
        counts = _normalize_schema(
            versioned.read() if versioned.exists() else _read_records(spark, path)
        )
    has_day = "day" in counts.columns
    counts = counts if has_day else with_day(counts)
    emitted_at = F.col("emitted_at")
    if expired_days:
        emitted_at = F.coalesce(
            emitted_at, F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400)
        )
    if start is not None:
        counts = counts.filter(emitted_at >= F.lit(start))
        counts = (
            counts.filter(F.col("day") >= utc_day(F.lit(start))) if has_day else counts
        )
    if end is not None:
        counts = counts.filter(emitted_at < F.lit(end))
        counts = (
            counts.filter(F.col("day") <= utc_day(F.lit(end))) if has_day else counts
        )
    return counts


def _is_written_by_stream(spark: SparkSession, path: str) -> bool:
    return (StoragePath(spark, path) / "_spark_metadata").exists()


def _read_records(
    spark: SparkSession, path: str, files: Iterable[str] = ()
) -> DataFrame:
    """Read all records under ``path``, or only those in ``files`` (relative to ``path``)."""
    is_stream_sink = _is_written_by_stream(spark, path)
    reader = spark.read.schema(
        INDEXED_COUNTS_SCHEMA if is_stream_sink else TABLE_SCHEMAS["stored_counts"]
    )
    if not files:
        return reader.parquet(path)
    patterns = (f"{escape_glob(path)}/{file}" for file in sorted(files))
    return reader.option("basePath", path).parquet(*patterns)


def _normalize_schema(counts: DataFrame) -> DataFrame:
    if "day" in counts.columns:
        counts = counts.withColumn("day", F.col("day").cast("date"))
    if "message_id" not in counts.columns:
        return counts
    return counts.withColumnRenamed("message_id", "record_id").withColumns(
        {name: parse_count_time(F.col(name)) for name in ("window_start", "window_end")}
    )


def _list_source_files(records: DataFrame) -> set[str]:
    """Return the input files of ``records`` as relative paths, e.g. ``day=2025-03-01/part-0``."""
    return {"/".join(unquote(uri).split("/")[-2:]) for uri in records.inputFiles()}


def _filter_files_before(files: Iterable[str], cut_off: date) -> set[str]:
    day_by_file = {file: file.partition("/")[0].removeprefix("day=") for file in files}
    return {
        file
        for file, day in day_by_file.items()
        if day != _NULL_PARTITION and day < cut_off.isoformat()
    }


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("mention_count", "records"))
    return rows.groupBy("day", "entity", "entity_type").agg(*sum_exprs)


class _RetentionState(NamedTuple):
    """Days before ``cut_off`` have expired; ``folded`` lists the files already rolled up."""

    cut_off: date
    folded: frozenset[str]


class DailyStore:
    """A day-partitioned table that rolls expired days up into per-entity totals, preserving sums.

    Totals are stored in ``_totals``. A single commit adds them and records their source files,
    which readers skip from then on. The rollup is therefore atomic, and the indexing job can keep
    appending concurrently. A late record for an expired day is read like any other record and is
    rolled up by the next run.

    After the commit, rolled-up files written through this instance are deleted. Files from other
    writers or earlier runs are never deleted: ``obsolete_files`` lists them, and they are safe to
    remove at any time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)
        self._totals = VersionedTable(
            spark, (self.root / "_totals").path, "day", keep_commits=1
        )
        self._own_files: set[str] = set()
        self._before_stream: set[str] | None = None

    def append(self, counts: DataFrame) -> None:
        """Append records with the ``stored_counts`` schema to their day partitions."""
        if _is_written_by_stream(self.spark, self.root.path):
            raise ValueError(f"only its indexing job can append to {self.root}")
        staging_dir = (self.root / "records").draft()
        write_counts(counts, staging_dir.path)
        for file in staging_dir.glob("day=*/*.parquet"):
            relative_path = f"{file.parent.name}/{file.name}"
            file.move_to(self.root / relative_path)
            self._own_files.add(relative_path)
        staging_dir.remove()

    @contextmanager
    def indexing(self) -> Iterator[str]:
        """Yield the output path for an indexing job that the caller runs inside this context.

        The table has a single writer, so this instance owns all files committed in the meantime.
        """
        self._before_stream = self._committed_files()
        try:
            yield self.root.path
            self._note_streamed_files()
        finally:
            self._before_stream = None

    def _note_streamed_files(self) -> None:
        if self._before_stream is not None and _is_written_by_stream(
            self.spark, self.root.path
        ):
            self._own_files |= self._committed_files() - self._before_stream

    def _committed_files(self) -> set[str]:
        return _list_source_files(
            _read_records(self.spark, self.root.make_folder().path)
        )

    def _files(self) -> set[str]:
        """Return existing data files, excluding deleted ones still in a streaming sink's log."""
        files = self._committed_files()
        if not all(file.startswith("day=") for file in files):
            raise ValueError(
                f"{self.root} does not hold its records directly in day folders"
            )
        if not _is_written_by_stream(self.spark, self.root.path):
            return files
        if not self.root.glob("day=*"):
            return set()
        return files & _list_source_files(
            _read_records(self.spark, self.root.path, ["day=*"])
        )

    def _retention(self) -> _RetentionState:
        metadata = self._totals.notes()
        cut_off = date.fromisoformat(metadata["cut_off"]) if metadata else date.min
        return _RetentionState(cut_off, frozenset(metadata.get("folded", ())))

    def _records(self, files: Iterable[str] = ()) -> DataFrame:
        records = _normalize_schema(_read_records(self.spark, self.root.path, files))
        records = records if "day" in records.columns else with_day(records)
        count = F.col("mention_count").cast("bigint")
        return records.withColumns(
            {"mention_count": count, "records": F.lit(1).cast("bigint")}
        )

    def expired_days(self) -> set[date]:
        return set(map(date.fromisoformat, self._totals.partitions()))

    def expire(self, cut_off: date) -> None:
        """Roll up all days before ``cut_off`` into totals. Records with a null day never expire.

        Only files pending rollup are read, and only the affected days' totals are rewritten.
        """
        files = self._files()
        retention = self._retention()
        pending = _filter_files_before(files - retention.folded, cut_off)
        rolled_up = pending | (files & retention.folded)
        if pending:
            metadata = {
                "cut_off": max(cut_off, retention.cut_off).isoformat(),
                "folded": sorted(rolled_up),
            }
            columns = ["day", "entity", "entity_type", "mention_count", "records"]
            self._totals.merge(
                self._records(pending).select(*columns),
                _aggregate_daily_totals,
                notes=metadata,
            )
        self._note_streamed_files()
        to_delete = rolled_up & self._own_files
        for file in to_delete:
            (self.root / file).remove()
        message = "%s: folded %d files and deleted %d; %d from other runs are obsolete"
        log.info(
            message, self.root, len(pending), len(to_delete), len(rolled_up - to_delete)
        )

    def obsolete_files(self) -> list[str]:
        """Return the files that have been rolled up but not yet deleted."""
        files = self._files() & self._retention().folded
        return [(self.root / file).path for file in sorted(files)]

    def read(self) -> DataFrame:
        """Return the union of records and daily totals; ``records`` is each row's record count.

        A total has a ``day``, an entity and its summed counts. All other columns are null.
        """
        files = self._files()
        retention = self._retention()
        if retention.cut_off == date.min:
            return self._records()
        day = F.col("day")
        df = self._records().filter(day.isNull() | (day >= F.lit(retention.cut_off)))
        if late_files := _filter_files_before(
            files - retention.folded, retention.cut_off
        ):
            df = df.unionByName(self._records(late_files))
        df = df.unionByName(self._totals.read(), allowMissingColumns=True)
        # Retry if another process expired more data meanwhile, as the union may be inconsistent.
        return df if self._retention() == retention else self.read()
