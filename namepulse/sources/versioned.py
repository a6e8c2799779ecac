"""Versioned Parquet tables that support overwrites and upserts alongside concurrent readers."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namepulse.sources.location import StoragePath

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED_KEY = ""


class VersionedTable:
    """A single-writer table with atomic, idempotent writes.

    Spark's overwrite mode deletes before it writes, so a crash loses data and readers see a partial
    table. Instead, each write adds new ``<partition>=<value>/version=<id>`` directories and then
    publishes a manifest in ``_commits`` that lists the current directory of every partition. Until
    then, readers see the previous snapshot.

    Streaming jobs pass the micro-batch ID as ``batch`` so that a replay is a no-op.
    Directories written by this instance are deleted ``keep_commits`` commits after being replaced.
    Those from earlier runs are never deleted, but ``obsolete_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        keep_commits: int = 10,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.partition = partition
        self._keep_commits = keep_commits
        self._written: set[str] = set()
        self._replaced: deque[set[str]] = deque()
        self._own_commit: dict | None = None

    def _last_commit(self) -> dict:
        """Return the latest commit, listing ``_commits`` only if the cache is empty or stale."""
        cached = self._own_commit
        if cached and (self.root / _commit_file_path(cached)).exists():
            if not (
                self.root / _commit_file_path({"number": cached["number"] + 1})
            ).exists():
                return cached
        commits = self.root.glob("_commits/*.json")
        if commits:
            return commits[-1].read_json()
        return {"number": 0, "folders": {}, "batch": None, "notes": {}}

    def exists(self) -> bool:
        return self._last_commit()["number"] > 0

    def has_applied(self, batch: str | None) -> bool:
        return batch is not None and self._last_commit()["batch"] == batch

    def notes(self) -> dict:
        """Return the custom metadata committed along with the data."""
        return self._last_commit()["notes"]

    def partitions(self) -> list[str]:
        return sorted(self._last_commit()["folders"])

    def obsolete_folders(self) -> list[str]:
        """Return the directories that the latest commit does not reference.

        They are safe to delete once no job is using the table.
        """
        active_suffixes = tuple(
            f"/{folder}" for folder in self._last_commit()["folders"].values()
        )
        version_dirs = self.root.glob("version=*") + self.root.glob("*/version=*")
        return [
            folder.path
            for folder in version_dirs
            if not folder.path.endswith(active_suffixes)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the given partitions."""
        commit = self._last_commit()
        if not commit["number"]:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return self._read(commit, partitions)

    def _read(
        self, commit: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        paths = [
            (self.root / folder).path
            for value, folder in commit["folders"].items()
            if partitions is None or value in partitions
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        rows: DataFrame,
        *,
        partitions: Collection[str] | None = None,
        batch: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``rows``."""
        last_commit = self._last_commit()
        if batch is not None and last_commit["batch"] == batch:
            return
        new_dirs = self._write(
            rows, f"v{last_commit['number'] + 1}-{uuid.uuid4().hex[:12]}"
        )
        retained_dirs = {
            value: folder
            for value, folder in last_commit["folders"].items()
            if partitions is not None and value not in partitions
        }
        commit = {
            "number": last_commit["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "folders": retained_dirs | new_dirs,
            "batch": batch or last_commit["batch"],
            "notes": last_commit["notes"] | (notes or {}),
        }
        (self.root / _commit_file_path(commit)).publish_json(commit)
        self._own_commit = commit
        self._written |= {*new_dirs.values(), _commit_file_path(commit)}
        self._clean_up(
            {*last_commit["folders"].values(), _commit_file_path(last_commit)}
            - {*retained_dirs.values()}
        )

    def merge(
        self,
        changes: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        *,
        moving_key: Sequence[str] = (),
        expired: Collection[str] = (),
        batch: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Upsert ``changes`` into a partitioned table, rewriting only the affected partitions.

        ``resolve`` receives the union of those partitions' existing rows and the changes, and
        returns one row per key. If an update can move a row to another partition, pass the key
        columns as ``moving_key`` so that its old partition is rewritten too. ``expired`` partitions
        are dropped in the same commit. ``changes`` is read twice, so materialize or cache it first.
        """
        last_commit = self._last_commit()
        if batch is not None and last_commit["batch"] == batch:
            return
        affected: set[str] = set()
        if last_commit["folders"]:
            partitions_df = changes.select(self.partition)
            if moving_key:
                keys = changes.select(*moving_key)
                matched_df = self._read(last_commit).join(
                    keys, keys.columns, "left_semi"
                )
                partitions_df = partitions_df.union(matched_df.select(self.partition))
            value = F.coalesce(
                F.col(self.partition).cast("string"), F.lit(_NULL_PARTITION)
            )
            affected = {
                row[0] for row in partitions_df.distinct().select(value).collect()
            }
            changes = changes.unionByName(self._read(last_commit, affected))
        self.replace(
            resolve(changes), partitions=affected | {*expired}, batch=batch, notes=notes
        )

    def _write(self, rows: DataFrame, version: str) -> dict[str, str]:
        if self.partition is None:
            rows.write.parquet((self.root / f"version={version}").path)
            return {_UNPARTITIONED_KEY: f"version={version}"}
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        rebalanced_df = rows.hint("rebalance", self.partition).withColumn(
            "version", F.lit(version)
        )
        rebalanced_df.write.mode("append").partitionBy(
            self.partition, "version"
        ).parquet(self.root.path)
        dir_names = [
            folder.parent.name for folder in self.root.glob(f"*/version={version}")
        ]
        return {
            unquote(name.partition("=")[2]): f"{name}/version={version}"
            for name in dir_names
        }

    def _clean_up(self, replaced_paths: set[str]) -> None:
        self._replaced.append(replaced_paths & self._written)
        while len(self._replaced) > self._keep_commits:
            for relative_path in self._replaced.popleft():
                (self.root / relative_path).remove()
                self._written.discard(relative_path)


class MergeOnReadTable:
    """A merge-on-read table whose write cost scales with the changes, not with the table size.

    Each append is stored as a segment. Reads merge all segments with ``resolve``, which returns one
    row per key and must accept its own output as input. Compaction is tiered: every ``fan_in``-th
    append compacts the preceding segments, every ``fan_in ** 2``-th includes the next tier too, and
    so on. Both the segment count and the rewrites per row are logarithmic in the number of appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ) -> None:
        self.segments = VersionedTable(spark, path, "segment")
        self._resolve = resolve
        self._fan_in = fan_in

    def notes(self) -> dict:
        return self.segments.notes()

    def read(self) -> DataFrame:
        return self._resolve(self.segments.read().drop("segment"))

    def add(
        self, changes: DataFrame, batch: str | None = None, notes: dict | None = None
    ) -> None:
        """Atomically append ``changes``, unless ``batch`` matches the last committed batch."""
        segment_id = self.notes().get("additions", 0) + 1
        compaction_span = next(
            self._fan_in**n for n in count() if segment_id % self._fan_in ** (n + 1)
        )
        to_compact = [
            name
            for name in self.segments.partitions()
            if int(name) > segment_id - compaction_span
        ]
        if to_compact:
            changes = changes.unionByName(
                self.segments.read(to_compact).drop("segment")
            )
        self.segments.replace(
            self._resolve(changes).withColumn("segment", F.lit(segment_id)),
            partitions=to_compact,
            batch=batch,
            notes={"additions": segment_id, **(notes or {})},
        )


def _commit_file_path(commit: dict) -> str:
    return f"_commits/{commit['number']:012d}.json"
