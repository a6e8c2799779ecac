"""DataFrame helpers shared by several operators.

All operators follow the same convention: output columns replace input columns of the same name,
and all other columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from namepulse.llm.ragged import iter_row_slices, lengths_to_offsets
from namepulse.sources.workspace import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

_BATCH_BYTES = 2**21


def quoted_col(col_name: str) -> Column:
    """Return ``F.col`` for a column name that may contain dots or backticks."""
    return F.col("`" + col_name.replace("`", "``") + "`")


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(quoted_col(col_name), F.lit(""))


def bytes_or_empty(col_name: str) -> Column:
    return text_or_empty(col_name).cast("binary")


def id_rank(id_col: str) -> Column:
    """Return a numeric sort key for an id column, with nulls last."""
    return F.coalesce(quoted_col(id_col).cast("long"), F.lit(MAX_ID))


def fold(id_col: str, num_folds: int) -> Column:
    """Assign each row to a fold by the CRC-32 of its id as a string. Null ids go to fold 0."""
    return F.crc32(F.coalesce(quoted_col(id_col).cast("string"), F.lit(""))) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_arrow_table(schema: pa.Schema, columns: Iterable) -> pa.Table:
    """Build a table from Arrow arrays, NumPy arrays or lists, with the exact types Spark expects."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, (pa.Array, pa.ChunkedArray))
            else pa.array(values, field.type)
        )
        for field, values in zip(schema, columns, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


@dataclass(frozen=True)
class PassthroughColumns:
    """Input columns under temporary aliases, to avoid name collisions with an operator's columns."""

    fields: tuple[StructField, ...]
    added: StructType

    @classmethod
    def of(
        cls, rows: DataFrame, added_ddl: str = "", keep: Sequence[str] | None = None
    ) -> PassthroughColumns:
        """Pass through the ``keep`` columns (default: all), except those ``added_ddl`` replaces."""
        schema = StructType.fromDDL(added_ddl) if added_ddl else StructType()
        replaced = {name.lower() for name in schema.names}
        fields = (
            rows.schema.fields if keep is None else [rows.schema[name] for name in keep]
        )
        return cls(
            tuple(field for field in fields if field.name.lower() not in replaced),
            schema,
        )

    @property
    def names(self) -> list[str]:
        return [f"carried_{i}" for i in range(len(self.fields))]

    @property
    def columns(self) -> list[Column]:
        return [
            quoted_col(field.name).alias(name)
            for field, name in zip(self.fields, self.names)
        ]

    @property
    def schema(self) -> StructType:
        aliased = [
            StructField(name, f.dataType) for f, name in zip(self.fields, self.names)
        ]
        return StructType([*aliased, *self.added.fields])

    def restore(self, rows: DataFrame) -> DataFrame:
        original_names = [field.name for field in self.fields]
        return rows.select(*self.schema.names).toDF(*original_names, *self.added.names)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    first_input_index: int = 0,
    limit: int = _BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``limit`` bytes, counting columns from ``first_input_index`` on."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 8, np.int64)
        for values in batch.columns[first_input_index:]:
            if pa.types.is_list(values.type):
                row_sizes += 8 * values.value_lengths().fill_null(0).to_numpy().astype(
                    np.int64
                )
            elif not pa.types.is_primitive(values.type):
                row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
        for start, stop in iter_row_slices(lengths_to_offsets(row_sizes), limit):
            yield batch.slice(start, stop - start)


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    added_ddl: str,
    compute_fn: Callable[..., Sequence],
    keep: Sequence[str] | None = None,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``added_ddl`` by applying ``compute_fn`` to ``inputs`` as Arrow arrays.

    Unlike a scalar UDF, this limits each call's input size in bytes, and a downstream filter cannot
    cause it to be evaluated twice. Spark cannot prune columns through it, so pass ``keep`` if only
    some are needed.
    """
    ship_package(rows.sparkSession)
    passthrough = PassthroughColumns.of(rows, added_ddl, keep)
    n_passthrough = len(passthrough.fields)
    schema = to_arrow_schema(passthrough.schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, n_passthrough, batch_bytes):
            computed = compute_fn(*batch.columns[n_passthrough:])
            yield from build_arrow_table(
                schema, [*batch.columns[:n_passthrough], *computed]
            ).to_batches()

    input_cols = [column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    return passthrough.restore(
        rows.select(*passthrough.columns, *input_cols).mapInArrow(
            append_columns, passthrough.schema
        )
    )


def aggregate_counts(
    rows: DataFrame, size: int, update_fn: Callable[..., None]
) -> np.ndarray:
    """Aggregate all rows into ``size`` counters, updated in place by ``update_fn(counts, *cols)``.

    Each task computes partial counts and Spark sums them, so the driver collects at most ``size``
    rows.
    """
    ship_package(rows.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in split_batches_by_size(batches):
            update_fn(counts, *batch.columns)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "total": counts[indices]})

    partial_counts_df = rows.mapInArrow(count_partition, "cell long, total long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return counts
