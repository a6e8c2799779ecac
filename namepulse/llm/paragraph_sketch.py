"""Fixed-size fingerprints for finding the paragraphs that differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Subtracting two tables cancels their shared digests. The rest are decoded
by peeling: a pure cell holds exactly one digest, and removing it can make other cells pure. If
peeling stalls, the difference is too large, and both texts are sketched again with more cells.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.llm import ragged
from namepulse.llm.frames import (
    WORD_PATTERN,
    quoted_col,
    text_or_empty,
    with_arrow_columns,
)

# Each digest hashes to one cell per section. A fingerprint can decode about a dozen differences.
_SECTIONS = 3
_FINGERPRINT_WIDTH = 8
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_BATCH_BYTES = 2**18

_DIFFERENCE_SCHEMA = (
    "likeness: double, removed: array<long>, added: array<long>, cells: int"
)


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 hash (seed 42) of each non-blank line."""
    paragraphs = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))


@dataclass(frozen=True)
class _DigestSets:
    """The paragraph digests of ``count`` texts, with each digest's text index in ``owners``.

    An IBLT stores sets, so a paragraph's second occurrence is its digest plus one, and so on.
    """

    digests: np.ndarray
    owners: np.ndarray
    count: int

    @classmethod
    def of(cls, digest_lists: pa.Array) -> _DigestSets:
        digests, offsets = ragged.flatten_lists(digest_lists)
        row_ids = ragged.owners(np.diff(offsets))
        digests = digests[np.lexsort((digests, row_ids))]
        occurrences = np.diff(ragged.run_starts(row_ids, digests), append=len(digests))
        return cls(
            (digests + ragged.concat_ranges(0, occurrences)).view(np.uint64),
            row_ids,
            len(digest_lists),
        )

    def only(self, row_ids: np.ndarray) -> _DigestSets:
        """Select the sets at ``row_ids``, which must be ascending, and reindex them from zero."""
        mask = np.isin(self.owners, row_ids)
        return _DigestSets(
            self.digests[mask],
            np.searchsorted(row_ids, self.owners[mask]),
            len(row_ids),
        )


def _checksum(digests: np.ndarray) -> np.ndarray:
    return ragged.mix64(~digests).astype(np.uint32)


class _InvertibleBloomTables:
    """A batch of IBLTs, with one row of ``cells`` per text or pair of texts."""

    def __init__(self, cells: np.ndarray) -> None:
        self.rows, self.size = cells.shape
        self.count, self.digests, self.checks = (
            cells[name].flatten() for name in _CELL_DTYPE.names
        )

    @classmethod
    def of(
        cls, digest_sets: _DigestSets, width: int = _FINGERPRINT_WIDTH
    ) -> _InvertibleBloomTables:
        tables = cls(np.zeros((digest_sets.count, _SECTIONS * width), _CELL_DTYPE))
        tables._add(
            digest_sets.owners,
            digest_sets.digests,
            np.ones(len(digest_sets.digests), np.int32),
        )
        return tables

    @classmethod
    def parse(cls, fingerprints: pa.Array) -> _InvertibleBloomTables:
        """Deserialize base64 fingerprints, treating null as the fingerprint of an empty text."""
        size = _SECTIONS * _FINGERPRINT_WIDTH
        empty = bytes(size * _CELL_DTYPE.itemsize)
        raw = [
            base64.b64decode(encoded) if encoded else empty
            for encoded in fingerprints.to_pylist()
        ]
        if any(len(table) != len(empty) for table in raw):
            raise ValueError("not a paragraph fingerprint")
        return cls(np.frombuffer(b"".join(raw), _CELL_DTYPE).reshape(-1, size))

    def _cells(self) -> np.ndarray:
        fields = [self.count, self.digests, self.checks]
        return np.rec.fromarrays(fields, dtype=_CELL_DTYPE).reshape(
            self.rows, self.size
        )

    def fingerprints(self) -> pa.Array:
        # A table's byte length is a multiple of three, so one base64 call can encode all tables.
        encoded = np.frombuffer(base64.b64encode(self._cells().tobytes()), np.uint8)
        return ragged.binary_rows(
            encoded, np.arange(self.rows + 1) * (len(encoded) // self.rows)
        )

    def paragraphs(self) -> np.ndarray:
        return self.count.reshape(self.rows, -1).sum(axis=1) // _SECTIONS

    def _add(
        self, row_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
    ) -> np.ndarray:
        """Insert digests, or delete those with sign -1. Return the indices of the updated cells."""
        width, updated_cells = self.size // _SECTIONS, []
        for section in range(_SECTIONS):
            buckets = ragged.mix64(
                digests ^ np.uint64(self.size + section)
            ) % np.uint64(width)
            cells = row_ids * self.size + section * width + buckets.astype(int)
            np.add.at(self.count, cells, signs)
            np.bitwise_xor.at(self.digests, cells, digests)
            np.bitwise_xor.at(self.checks, cells, _checksum(digests))
            updated_cells.append(cells)
        return np.concatenate(updated_cells)

    def minus(self, other: _InvertibleBloomTables) -> _InvertibleBloomTables:
        difference = _InvertibleBloomTables(self._cells())
        difference.count -= other.count
        difference.digests ^= other.digests
        difference.checks ^= other.checks
        return difference

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Decode in place. Return a success mask and decoded tables' row IDs, digests and signs."""
        cells = np.arange(len(self.count))
        recovered = [(cells[:0], self.digests[:0], self.count[:0])]
        for _ in range(self.size):
            cells = cells[np.abs(self.count[cells]) == 1]
            cells = cells[self.checks[cells] == _checksum(self.digests[cells])]
            if not len(cells):
                break
            # Deduplicate: a digest can be in several pure cells, but must be removed only once.
            cells = cells[np.lexsort((self.digests[cells], cells // self.size))]
            cells = cells[ragged.run_starts(cells // self.size, self.digests[cells])]
            recovered.append(
                (cells // self.size, self.digests[cells], self.count[cells])
            )
            cells = self._add(recovered[-1][0], recovered[-1][1], -recovered[-1][2])
        is_nonempty = (self.count != 0) | (self.digests != 0) | (self.checks != 0)
        is_decoded = ~is_nonempty.reshape(self.rows, -1).any(axis=1)
        row_ids, digests, signs = map(np.concatenate, zip(*recovered))
        return is_decoded, *(
            values[is_decoded[row_ids]] for values in (row_ids, digests, signs)
        )


def _compute_difference(
    old: _InvertibleBloomTables,
    new: _InvertibleBloomTables,
    digest_sets: tuple[_DigestSets, _DigestSets] | None = None,
) -> dict[str, pa.Array]:
    """Compute the difference fields. Failed decodes give nulls unless ``digest_sets`` allows a retry."""
    is_decoded, *first_attempt = old.minus(new).peel()
    recovered, cell_counts, pending = (
        [first_attempt],
        np.full(old.rows, old.size),
        np.flatnonzero(~is_decoded),
    )
    width = _FINGERPRINT_WIDTH
    while digest_sets and len(pending):
        width *= 2
        resized = [
            _InvertibleBloomTables.of(side.only(pending), width) for side in digest_sets
        ]
        is_decoded, row_ids, digests, signs = resized[0].minus(resized[1]).peel()
        recovered.append((pending[row_ids], digests, signs))
        cell_counts[pending], pending = resized[0].size, pending[~is_decoded]
    row_ids, digests, signs = map(np.concatenate, zip(*recovered))
    order = np.lexsort((digests.view(np.int64), row_ids))
    row_ids, digests, signs = (
        row_ids[order],
        digests.view(np.int64)[order],
        signs[order],
    )
    failed = np.isin(np.arange(old.rows), pending)

    def select_digests(sign: int) -> pa.Array:
        offsets = ragged.lengths_to_offsets(
            np.bincount(row_ids[signs == sign], minlength=old.rows)
        )
        offsets = pa.array(offsets, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, digests[signs == sign], mask=pa.array(failed)
        )

    n_total = old.paragraphs() + new.paragraphs()
    n_differing = np.bincount(row_ids, minlength=old.rows)
    jaccard = np.where(
        n_total > 0, (n_total - n_differing) / np.maximum(n_total + n_differing, 1), 1.0
    )
    return {
        "likeness": pa.array(jaccard, mask=failed),
        "removed": select_digests(1),
        "added": select_digests(-1),
        "cells": pa.array(cell_counts, pa.int32()),
    }


def _to_struct_array(fields: Mapping[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compare_versions(
    rows: DataFrame,
    text: str = "text",
    versions: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and its difference from each column in ``versions``.

    For a version ``v``, the struct ``v_difference`` contains its ``fingerprint``, the ``removed``
    and ``added`` digests, the number of ``cells`` needed to decode them, and ``likeness``: the
    multiset Jaccard similarity of the two texts' paragraphs, ignoring order.

    A null text has no paragraphs, and two texts without any have likeness 1. Rows are independent,
    and empty input gives empty output. The ``keep`` columns (default: all) are passed through.
    """

    def compare_batch(*digests: pa.Array) -> list[pa.Array]:
        base_sets, *other_versions = map(_DigestSets.of, digests)
        base_tables = _InvertibleBloomTables.of(base_sets)
        columns = [base_tables.fingerprints()]
        for version_sets in other_versions:
            version_tables = _InvertibleBloomTables.of(version_sets)
            fields = _compute_difference(
                base_tables, version_tables, (base_sets, version_sets)
            )
            columns.append(
                _to_struct_array(
                    {"fingerprint": version_tables.fingerprints(), **fields}
                )
            )
        return columns

    structs = [
        f"`{name}_difference` struct<fingerprint: string, {_DIFFERENCE_SCHEMA}>"
        for name in versions
    ]
    inputs = [paragraph_digests(text_or_empty(name)) for name in (text, *versions)]
    output_schema = ", ".join(["fingerprint string", *structs])
    return with_arrow_columns(
        rows, inputs, output_schema, compare_batch, keep, _BATCH_BYTES
    )


def compare_fingerprints(rows: DataFrame, old: str, new: str) -> DataFrame:
    """Add the ``difference`` between two stored fingerprints, without reading the texts.

    If it is too large to decode, its fields are null; use ``compare_versions`` on those rows' texts.
    """

    def compare_batch(before: pa.Array, after: pa.Array) -> list[pa.Array]:
        return [
            _to_struct_array(
                _compute_difference(
                    _InvertibleBloomTables.parse(before),
                    _InvertibleBloomTables.parse(after),
                )
            )
        ]

    return with_arrow_columns(
        rows,
        [quoted_col(old), quoted_col(new)],
        f"difference struct<{_DIFFERENCE_SCHEMA}>",
        compare_batch,
    )
