"""Data skew mitigation: hot key detection, salted joins and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is salted into buckets of about this size.
HOT_ROWS = 200_000

# At most this many keys are salted; any other key then has under 1/1,000 of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 10_000


def _with_salt(
    rows: DataFrame, salt_cols: Sequence[str], num_salts: Column
) -> DataFrame:
    if "_salt" in rows.columns:
        return rows
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), num_salts).cast("int")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    num_salts: Column,
    how: str = "inner",
) -> DataFrame:
    """Salt ``rows`` by a hash of ``salt_cols`` and join to ``lookup``, replicated once per salt.

    ``num_salts`` may depend on the join keys only.
    """
    salted = _with_salt(rows, salt_cols, num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the key values that have too many rows for a single task. Usually empty.

    ``salts`` is the number of salt buckets needed for the most frequent value.
    """

    hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def find(cls, rows: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
        """Detect hot keys in ``rows``, skipping the scan if ``row_count`` is too small for any."""
        if row_count is not None and row_count <= HOT_ROWS:
            return cls()
        counts = rows.groupBy(F.xxhash64(key).alias("hash")).agg(
            F.count("*").alias("rows")
        )
        hot_counts = counts.filter(F.col("rows") > HOT_ROWS).orderBy(F.desc("rows"))
        hot_keys = hot_counts.limit(_MAX_HOT_KEYS).collect()
        num_salts = (
            min(math.ceil(hot_keys[0].rows / HOT_ROWS), _MAX_SALTS) if hot_keys else 1
        )
        return cls(tuple(row.hash for row in hot_keys), num_salts)

    def contain(self, column: str) -> Column:
        return F.xxhash64(column).isin(*self.hashes) if self.hashes else F.lit(False)

    def bucketed(
        self, rows: DataFrame, key: str, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Salt, repartition and sort ``rows`` in preparation for a ``join`` on ``key``.

        Once persisted, the result can be joined repeatedly without being shuffled again.
        """
        keys = [key, "_salt"] if self.hashes else [key]
        if self.hashes:
            rows = _with_salt(
                rows, salt_cols, F.when(self.contain(key), self.salts).otherwise(1)
            )
        return repartition_across_tasks(rows, *keys).sortWithinPartitions(*keys)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "inner",
        salt_condition: Column | None = None,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, salting rows where the first column of ``on`` is a hot key.

        ``salt_condition`` further restricts salting with a predicate on the other join keys.
        """
        if not self.hashes:
            return rows.join(lookup, list(on), how)
        is_hot = (
            self.contain(on[0])
            if salt_condition is None
            else self.contain(on[0]) & salt_condition
        )
        return salted_join(
            rows, lookup, on, salt_cols, F.when(is_hot, self.salts).otherwise(1), how
        )


def repartition_across_tasks(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce small but compute-heavy data."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch of a few thousand rows, without a shuffle or state.

    Streaming ``dropDuplicates`` sends all duplicates of a row to one task; this reduces them first.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
