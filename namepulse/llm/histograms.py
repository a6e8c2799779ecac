"""Compressed sparse histograms, small enough to store with every document.

Scoring a document against corpus-wide statistics takes two passes. Storing the counts from the
first pass lets the second avoid reading and tokenizing the texts again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from namepulse.llm.frames import quoted_col, aggregate_counts, with_arrow_columns


@cache
def _get_zstd_codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def pack(bins: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize ascending ``bins`` and their ``counts``, delta-encoding the bin indices.

    Deltas and counts are mostly small, so they compress well once split into byte planes.
    """
    if not len(bins):
        return b""
    values = np.concatenate([bins[:1], bins[1:] - bins[:-1], counts]).astype("<u4")
    return _get_zstd_codecs()[0].compress(
        values.view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def pack_table(table: np.ndarray) -> bytes:
    bins = np.flatnonzero(table != 0)
    return pack(bins, table[bins])


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(
        packed and _get_zstd_codecs()[1].decompress(packed), np.uint8
    ).reshape(4, -1)
    deltas, counts = (
        np.ascontiguousarray(planes.T).view("<u4").astype(np.int64).reshape(2, -1)
    )
    return np.cumsum(deltas), counts


def add_to(table: np.ndarray, histograms: pa.Array) -> None:
    for bins, counts in map(unpack, histograms.to_pylist()):
        table[bins] += counts


def total(rows: DataFrame, histogram_col: str, n_bins: int) -> np.ndarray:
    """Sum the histograms in ``histogram_col``. All bin indices must be less than ``n_bins``."""
    return aggregate_counts(rows.select(quoted_col(histogram_col)), n_bins, add_to)


def with_weighted_sums(
    rows: DataFrame,
    histogram_col: str,
    weights: Mapping[str, np.ndarray],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a column per vector in ``weights``, holding its dot product with the row's histogram."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(
        np.column_stack(list(weights.values()))
    )

    def compute_weighted_sums(histograms: pa.Array) -> np.ndarray:
        sums = np.zeros((len(histograms), broadcast_weights.value.shape[1]), np.int64)
        for row, (bins, counts) in enumerate(map(unpack, histograms.to_pylist())):
            sums[row] = counts @ broadcast_weights.value[bins]
        return np.ascontiguousarray(sums.T)

    added_ddl = ", ".join(f"{col_name} long" for col_name in weights)
    return with_arrow_columns(
        rows, [quoted_col(histogram_col)], added_ddl, compute_weighted_sums, keep
    )
