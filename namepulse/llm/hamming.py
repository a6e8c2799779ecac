"""Hamming distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into m parts, each with a threshold (-1 skips the part). If the thresholds sum to
``distance - m + 1``, any fingerprint within ``distance`` is within the threshold in at least one
part (Qin et al., 2018). Thresholds are allocated per fingerprint, so that it probes a larger radius
in sparse parts and skips dense ones. The allocation affects only the cost, never the result.

A cell is the hash bucket for one value of one part, and serves as the join key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.llm import ragged
from namepulse.llm.frames import get_shuffle_partitions, aggregate_counts

# Cells with more entries than this are salted into tiles of about this size.
TILE_ENTRIES = 8192

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 40
_HISTOGRAM_BITS = 11
_ENTRIES_PER_GROUP = 500_000
_CANDIDATE_BATCH_SIZE = 2**18
# Hot cells are detected on a 1-in-N sample of the fingerprints, and only the largest are tiled.
# Every remaining cell then holds a negligible fraction of the entries.
_SKEW_SAMPLING_FACTOR = 32
_MAX_HOT_CELLS = 100_000


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    raw_bytes = np.ascontiguousarray(fingerprints, "<i8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, 64)


def _bits_to_int(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each row's bits at ``positions`` into an integer."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    subsets = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in subsets], np.uint64
    ).view(np.int64)


def partition_correlated_bits(
    cooccurrence: np.ndarray, count: int, parts: int
) -> list[np.ndarray]:
    """Partition the bit positions using their ``cooccurrence`` matrix over ``count`` fingerprints.

    Each part starts with the most correlated unassigned bit and greedily adds the bits most
    correlated with the part. This confines skew to a few parts, which the thresholds can avoid.
    """
    means = np.diag(cooccurrence) / count
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(cooccurrence / count - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_corr, 0)
    unassigned, bit_parts = list(range(64)), []
    for size in map(len, np.array_split(unassigned, parts)):
        part = []
        while len(part) < size:
            part.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        bit_parts.append(np.array(part))
    return bit_parts


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds for each row.

    ``costs[row, part, t + 1]`` is the cost of threshold t. This is a knapsack problem: each part is
    allocated a budget of t + 1, and the budgets must sum to ``distance + 1``.
    """
    n_rows, n_parts, _ = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, n_parts):
        candidate_costs = np.full((n_rows, distance + 2, distance + 2), np.inf)
        for budget in range(distance + 2):
            prev_costs = min_costs[:, : distance + 2 - budget]
            candidate_costs[:, budget:, budget] = prev_costs + costs[:, part, [budget]]
        min_costs = candidate_costs.min(axis=2)
        choices.append(candidate_costs.argmin(axis=2))
    remaining = np.full(n_rows, distance + 1)
    budgets = []
    for choice in reversed(choices):
        budgets.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - budgets[-1]
    return np.column_stack([remaining, *reversed(budgets)]) - 1


def _split_for_histograms(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, -(-len(part) // _HISTOGRAM_BITS))


def _distance_distribution(
    frequencies: np.ndarray, width: int, distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints at each Hamming distance from each histogram value."""
    values = np.arange(2**width)
    distribution = np.zeros((2**width, distance + 1))
    distribution[:, 0] = frequencies[: 2**width]
    for bit in range(width):
        distribution[:, 1:] = distribution[:, 1:] + distribution[values ^ 1 << bit, :-1]
    return distribution


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning, histograms for estimating candidate counts, and hot cells to tile."""

    distance: int
    count: int
    parts: list[np.ndarray]
    histograms: list[list[np.ndarray]]
    tiles: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls, fingerprints_df: DataFrame, count: int, distance: int, parts: int
    ) -> SearchPlan:
        """Build a plan from all ``count`` fingerprints, in two passes with fixed-size counters."""

        def count_bit_pairs(counts: np.ndarray, values: pa.Array) -> None:
            bits = _unpack_bits(values.to_numpy()).astype(np.float32)
            counts += (bits.T @ bits).astype(np.int64).ravel()

        cooccurrence = aggregate_counts(
            fingerprints_df, 64 * 64, count_bit_pairs
        ).reshape(64, 64)
        bit_parts = partition_correlated_bits(cooccurrence, count, parts)
        chunks = [chunk for part in bit_parts for chunk in _split_for_histograms(part)]
        n_bins = 2**_HISTOGRAM_BITS

        def count_chunk_values(counts: np.ndarray, values: pa.Array) -> None:
            bits = _unpack_bits(values.to_numpy())
            counts += np.concatenate(
                [np.bincount(_bits_to_int(bits, c), minlength=n_bins) for c in chunks]
            )

        frequencies = iter(
            aggregate_counts(
                fingerprints_df, len(chunks) * n_bins, count_chunk_values
            ).reshape(-1, n_bins)
            / count
        )
        histograms = [
            [
                _distance_distribution(next(frequencies), len(chunk), distance)
                for chunk in _split_for_histograms(part)
            ]
            for part in bit_parts
        ]
        return cls(distance, count, bit_parts, histograms)

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Allocate thresholds by estimated cost, assuming a part's chunks are independent."""
        radii = range(self.distance + 1)
        costs = np.zeros((len(bits), len(self.parts), self.distance + 2))
        for part_idx, (part, histograms) in enumerate(zip(self.parts, self.histograms)):
            part_pmf = np.eye(1, len(radii)).repeat(len(bits), axis=0)
            for chunk, histogram in zip(_split_for_histograms(part), histograms):
                chunk_pmf = histogram[_bits_to_int(bits, chunk)]
                part_pmf = np.column_stack(
                    [
                        (part_pmf[:, : r + 1] * chunk_pmf[:, r::-1]).sum(axis=1)
                        for r in radii
                    ]
                )
            n_probes = np.array(
                [math.comb(len(part), radius) for radius in radii], float
            )
            costs[:, part_idx, 1:] = np.cumsum(
                self.count * part_pmf + _PROBE_COST * n_probes, axis=1
            )
        return allocate_thresholds(costs, self.distance)

    def _entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield each fingerprint's index entry per part, and probes for cells within threshold."""
        bits = _unpack_bits(fingerprints)
        thresholds = self.thresholds(bits)
        for part_idx, part in enumerate(self.parts):
            values = _bits_to_int(bits, part)
            yield values * len(self.parts) + part_idx, fingerprints, False
            for radius in np.unique(
                thresholds[thresholds[:, part_idx] >= 0, part_idx]
            ).tolist():
                rows = np.flatnonzero(thresholds[:, part_idx] == radius)
                masks = _bit_flip_masks(len(part), radius)
                for batch_rows in np.array_split(
                    rows, -(-len(rows) * len(masks) // _ENTRIES_PER_GROUP)
                ):
                    cells = (values[batch_rows, None] ^ masks).ravel() * len(
                        self.parts
                    ) + part_idx
                    yield cells, np.repeat(fingerprints[batch_rows], len(masks)), True

    def _tiled(self, cells: np.ndarray, fingerprints: np.ndarray, is_probe: bool):
        """Salt each hot cell into a square grid of tiles.

        Index entries are replicated across a row and probes down a column.
        """
        hot_cells = np.array(sorted(self.tiles))
        grid_sizes = np.array([self.tiles[cell] for cell in hot_cells.tolist()])
        hot_idx = np.searchsorted(hot_cells, cells) % len(hot_cells)
        n_replicas = np.where(hot_cells[hot_idx] == cells, grid_sizes[hot_idx], 1)
        salt = np.repeat(
            (ragged.mix64(fingerprints) >> np.uint64(1)).view(np.int64) % n_replicas,
            n_replicas,
        )
        replica_idx = ragged.concat_ranges(0, n_replicas)
        tile = (replica_idx << 32 | salt) if is_probe else (salt << 32 | replica_idx)
        cells = ragged.mix64(np.repeat(cells, n_replicas)).view(np.int64) + tile
        return cells, np.repeat(fingerprints, n_replicas)

    def entries(self, fingerprints_df: DataFrame) -> DataFrame:
        broadcast_plan = fingerprints_df.sparkSession.sparkContext.broadcast(self)

        def generate_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            plan = broadcast_plan.value
            for batch in batches:
                for cells, values, is_probe in plan._entries(batch[0].to_numpy()):
                    if plan.tiles:
                        cells, values = plan._tiled(cells, values, is_probe)
                    columns = [cells, values, np.full(len(cells), is_probe)]
                    yield pa.record_batch(
                        columns, names=["cell", "fingerprint", "probe"]
                    )

        return fingerprints_df.mapInArrow(
            generate_entries, "cell long, fingerprint long, probe boolean"
        )

    def with_tiles(self, fingerprints_df: DataFrame) -> SearchPlan:
        sample_df = fingerprints_df.filter(
            F.pmod(F.xxhash64("fingerprint"), F.lit(_SKEW_SAMPLING_FACTOR)) == 0
        )
        grid_size = F.ceil(F.count("*") * _SKEW_SAMPLING_FACTOR / TILE_ENTRIES).alias(
            "side"
        )
        hot_cells_df = (
            self.entries(sample_df)
            .groupBy("cell")
            .agg(grid_size)
            .filter(F.col("side") > 1)
        )
        top_cells_df = hot_cells_df.orderBy(F.desc("side")).limit(_MAX_HOT_CELLS)
        return replace(self, tiles=dict(top_cells_df.collect()))


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := root[edges][:, root[edges[0]] != root[edges[1]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _verify_candidates(entries: pa.Table, distance: int) -> pa.Table:
    """Compare each probe with its cell's index entries and return a spanning forest of matches."""
    entries = entries.sort_by("cell")
    cells, values, is_probe = (
        entries[name].to_numpy() for name in ("cell", "fingerprint", "probe")
    )
    indexed = values[~is_probe]
    probes = values[is_probe]
    starts, stops = (
        np.searchsorted(cells[~is_probe], cells[is_probe], side)
        for side in ("left", "right")
    )
    sizes = stops - starts
    edges = (values[:0], values[:0])
    for start, end in ragged.iter_row_slices(
        ragged.lengths_to_offsets(sizes), _CANDIDATE_BATCH_SIZE
    ):
        queries = np.repeat(probes[start:end], sizes[start:end])
        candidates = indexed[ragged.concat_ranges(starts[start:end], sizes[start:end])]
        # Every matching pair is found in both directions, so keep only one.
        is_match = (
            np.bitwise_count((queries ^ candidates).view(np.uint64)) <= distance
        ) & (queries > candidates)
        edges = spanning_forest_edges(
            np.append(edges[0], queries[is_match]),
            np.append(edges[1], candidates[is_match]),
        )
    return pa.table(list(edges), names=["high", "low"])


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, count: int, distance: int, parts: int | None = None
) -> DataFrame:
    """Return (``high``, ``low``) edges with the same components as all pairs within ``distance``.

    ``fingerprints_df`` must be materialized and hold ``count`` distinct values in a ``fingerprint``
    column. By default, ``parts`` is chosen so that each part is about ``log2(count)`` bits wide.
    """
    spark = fingerprints_df.sparkSession
    if count < 2 or distance == 0:
        return spark.createDataFrame([], "high long, low long")
    parts = parts or max(2, min(distance, int(64 / math.log2(count))))
    plan = SearchPlan.of(fingerprints_df, count, distance, parts).with_tiles(
        fingerprints_df
    )
    entries_per_fingerprint = parts * len(
        _bit_flip_masks(-(-64 // parts), distance // parts)
    )
    n_groups = max(
        count * entries_per_fingerprint // _ENTRIES_PER_GROUP,
        get_shuffle_partitions(spark),
    )
    entries_df = plan.entries(fingerprints_df).withColumn(
        "group", F.pmod(F.xxhash64("cell"), F.lit(n_groups)).cast("int")
    )
    grouped = entries_df.repartitionById(n_groups, "group").groupBy("group")
    return grouped.applyInArrow(
        lambda table: _verify_candidates(table, distance), "high long, low long"
    )
