"""Running aggregates over ordered rows, without sorting all rows of a key in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepulse.sources.workspace import Workspace


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows split into range partitions of similar size, by ``keys`` and then by ``order``.

    A window partitioned only by key would send the whole history of a news source, or of a URL
    that is in every poll, to one task. Here the window runs within each partition and is combined
    with the aggregate of the preceding partitions. Range boundaries follow the data distribution,
    so hot keys and traffic spikes do not cause skew.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        workspace: Workspace,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
    ) -> RangePartitionedRows:
        """Partition and save ``rows`` to fix the ranges. ``order_by`` must be unique per key."""
        partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(workspace.save(partitioned), tuple(keys), tuple(order_by))

    def with_earlier_max(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the maximum ``value`` over the key's preceding rows, or null if there are none."""
        return self._with_earlier(output_col, value, F.max, F.greatest)

    def with_previous(self, output_col: str, input_col: str) -> RangePartitionedRows:
        """Add the value of ``input_col`` from the key's previous row, like ``lag``."""
        lagged = self.with_earlier_max(
            output_col, F.struct(*self.order, F.col(input_col).alias("_value"))
        )
        return replace(
            lagged, rows=lagged.rows.withColumn(output_col, F.col(output_col)["_value"])
        )

    def with_earlier_sum(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the sum of ``value`` over the key's preceding rows, or 0 if there are none."""

        def null_safe_add(left: Column, right: Column) -> Column:
            return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

        return self._with_earlier(output_col, value, F.sum, null_safe_add)

    def _with_earlier(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> RangePartitionedRows:
        partition_cols = [*self.keys, "_slice"]
        preceding_frame = (Window.unboundedPreceding, -1)
        local_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(*preceding_frame)
        )
        cross_partition_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(*preceding_frame)
        )
        # At most one row per partition, since only its first key can continue from an earlier one.
        carry_over = (
            self.rows.groupBy(*partition_cols)
            .agg(aggregate(value).alias("_carried"))
            .withColumn(
                "_carried", aggregate(F.col("_carried")).over(cross_partition_window)
            )
            .filter(F.col("_carried").isNotNull())
        )
        rows = (
            self.rows.withColumn(output_col, aggregate(value).over(local_window))
            .join(F.broadcast(carry_over), partition_cols, "left")
            .withColumn(output_col, combine(F.col(output_col), F.col("_carried")))
        )
        return replace(self, rows=rows.drop("_carried"))
