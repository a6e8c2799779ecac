"""Batched counting of entity pairs within one tile of ``cooccurrence``.

Enumerating all pairs in a group is infeasible for a long-running story with a million entities, so
this uses prefix filtering (Chaudhuri et al., 2006). Each entity's ``min_shared - 1`` largest groups
form its suffix and the rest its prefix; a qualifying pair must share a group in both prefixes.
Candidates are generated from prefixes only, so the largest groups produce none and rare entities
are pruned. Suffix groups are then verified by lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TILE_PAIRS_SCHEMA = "one string, other string, shared long"

# Entities are processed in batches that generate about this many candidate pairs.
PORTION_PAIRS = 2**18


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.argsort(np.argsort(values))


def count_pairs_in_tile(tile: pa.Table, min_shared: int) -> Iterator[pa.RecordBatch]:
    """Yield pairs sharing at least ``min_shared`` groups, given distinct group and entity rows.

    Entities with ``side`` -1 are paired with those on side 1, and those on side 0 with each other.
    """
    encoded = tile["entity"].combine_chunks().dictionary_encode()
    entity_ids = encoded.indices.to_numpy()
    suffix_len = min_shared - 1
    is_frequent = np.bincount(entity_ids)[entity_ids] > suffix_len
    if not is_frequent.any():
        return
    codes, entity_ids = np.unique(entity_ids[is_frequent], return_inverse=True)
    group_ids = np.unique(
        tile["group_no"].to_numpy()[is_frequent], return_inverse=True
    )[1]
    group_ids = _ranks(np.bincount(group_ids))[group_ids]
    side = np.zeros(len(codes), int)
    side[entity_ids] = tile["side"].to_numpy()[is_frequent]

    # Entities are ranked by where their prefix ends and paired only with later ones, so any shared
    # group outside both prefixes must be in the first entity's suffix.
    suffix_rows = np.cumsum(np.bincount(entity_ids))[:, None] - np.arange(1, min_shared)
    suffixes = group_ids[np.lexsort((group_ids, entity_ids))[suffix_rows]]
    order = np.argsort(suffixes[:, -1])
    entities = encoded.dictionary.take(codes[order])
    side = side[order]
    suffixes = suffixes[order]
    entity_ids = np.argsort(order)[entity_ids]

    def encode_key(
        groups: np.ndarray, sides: np.ndarray, ranks: np.ndarray | int
    ) -> np.ndarray:
        return (3 * groups + sides + 1) * len(entities) + ranks

    sorted_keys = np.sort(encode_key(group_ids, side[entity_ids], entity_ids))
    prefix_rows = np.flatnonzero(group_ids < suffixes[entity_ids, -1])
    prefix_rows = prefix_rows[np.argsort(entity_ids[prefix_rows])]
    entity_ids = entity_ids[prefix_rows]
    group_ids = group_ids[prefix_rows]
    starts = sorted_keys.searchsorted(
        encode_key(group_ids, -side[entity_ids], entity_ids + 1)
    )
    counts = (
        sorted_keys.searchsorted(
            encode_key(group_ids, -side[entity_ids], len(entities))
        )
        - starts
    )

    for first, second, overlap in _generate_candidate_pairs(
        entity_ids, starts, counts, sorted_keys % len(entities)
    ):
        for remaining in reversed(range(suffix_len)):
            probe_keys = encode_key(suffixes[first, remaining], -side[first], second)
            overlap += (
                sorted_keys.take(sorted_keys.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            can_qualify = overlap + remaining >= min_shared
            first = first[can_qualify]
            second = second[can_qualify]
            overlap = overlap[can_qualify]
        columns = [entities.take(first), entities.take(second), overlap]
        yield pa.record_batch(columns, names=["one", "other", "shared"])


def _generate_candidate_pairs(
    name: np.ndarray, starts: np.ndarray, counts: np.ndarray, partner_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs and counts, matching each id in sorted ``name`` to a slice of ``partner_ids``."""
    offsets = np.cumsum(counts) - counts
    batch_ids = offsets[name.searchsorted(name)] // PORTION_PAIRS
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(name)]
    for batch in map(slice, boundaries, boundaries[1:]):
        indices = np.repeat(starts[batch] - offsets[batch], counts[batch])
        indices += offsets[batch.start] + np.arange(len(indices))
        packed_pairs = (
            np.repeat(name[batch] << 32, counts[batch]) | partner_ids[indices]
        )
        pairs, overlap = np.unique(packed_pairs, return_counts=True)
        yield pairs >> 32, pairs & (2**32 - 1), overlap
