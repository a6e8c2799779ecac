"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over many groups.

Multikey quicksort orders the suffixes by their leading bytes. Suffixes that are still tied share a
long prefix, which quicksort would compare repeatedly, so a blind trie sorts them with one full
comparison each. Every step is a single array operation across all remaining unsorted groups.
"""

from __future__ import annotations

import numpy as np

from namepulse.llm.ragged import lengths_to_offsets, owners, concat_ranges

SHALLOW_BYTES = 16
# Maximum group size for a trie. Quicksort keeps partitioning larger groups at increasing depth.
TRIE_MEMBERS = 24


class Suffixes:
    """The suffixes of ``text``, compared by their first ``depth`` bytes, which must be in bounds."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.text = np.concatenate([text, np.zeros(8, np.uint8)])
        self.levels = -(-depth // 8)
        self._words = np.ndarray(len(text) + 1, ">u8", self.text, strides=(1,))
        self._masks = np.full(self.levels, 2**64 - 1, np.uint64)
        self._masks[-1] <<= np.uint64(8 * (-depth % 8))

    def word(self, starts: np.ndarray, level: np.ndarray | int) -> np.ndarray:
        """Read eight bytes at offset ``8 * level`` as big-endian integers, preserving sort order."""
        return self._words[starts + 8 * level] & self._masks[level]

    def bit(self, starts: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (self.text[starts + (position >> 3)] >> (7 - (position & 7))) & 1

    def first_difference(
        self, left: np.ndarray, right: np.ndarray, level: int
    ) -> np.ndarray:
        """Return the first differing bit of each suffix pair from word ``level`` on, or -1 if none."""
        positions = np.full(len(left), -1)
        pending = np.arange(len(left))
        for level in range(level, self.levels):
            diff_bits = self.word(left[pending], level) ^ self.word(
                right[pending], level
            )
            differs = diff_bits != 0
            smeared = diff_bits[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                smeared |= smeared >> np.uint64(shift)
            positions[pending[differs]] = 64 * (level + 1) - np.bitwise_count(
                smeared
            ).astype(int)
            pending = pending[~differs]
        return positions

    def sort(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at ``starts`` within consecutive groups of the given ``sizes``.

        Returns the sort permutation and a mask of the positions that tie with the previous one.
        """
        order = np.arange(len(starts))
        tied = np.zeros(len(starts), bool)
        shallow_levels = SHALLOW_BYTES // 8
        offsets = lengths_to_offsets(sizes)[:-1]
        levels = np.zeros(len(sizes), int)
        deep_offsets, deep_sizes = [], []
        while len(offsets):
            at_max_depth = levels == self.levels
            tied[concat_ranges(offsets[at_max_depth] + 1, sizes[at_max_depth] - 1)] = (
                True
            )
            unsorted = ~at_max_depth & (sizes > 1)
            use_trie = unsorted & (levels >= shallow_levels) & (sizes <= TRIE_MEMBERS)
            deep_offsets.append(offsets[use_trie])
            deep_sizes.append(sizes[use_trie])
            active = np.flatnonzero(unsorted & ~use_trie)
            offsets, sizes, levels = self._split(
                starts, order, offsets[active], sizes[active], levels[active]
            )
        if any(map(len, deep_sizes)):
            sizes = np.concatenate(deep_sizes)
            positions = concat_ranges(np.concatenate(deep_offsets), sizes)
            ranks = _BlindTries(
                self, starts[order[positions]], sizes, shallow_levels
            ).ranks()
            by_rank = np.argsort(ranks, kind="stable")
            order[positions] = order[positions[by_rank]]
            tied[positions[1:]] = np.diff(ranks[by_rank]) == 0
        return order, tied

    def _split(
        self,
        starts: np.ndarray,
        order: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        levels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Three-way partition each group around a pivot. The equal part advances to the next word."""
        members = order[concat_ranges(offsets, sizes)]
        group_ids = owners(sizes)
        keys = self.word(starts[members], levels[group_ids])
        key_offsets = lengths_to_offsets(sizes)[:-1]
        low, middle, high = (
            keys[key_offsets + sizes * quarter // 4] for quarter in (1, 2, 3)
        )
        pivot = np.clip(high, np.minimum(low, middle), np.maximum(low, middle))[
            group_ids
        ]
        side = (keys >= pivot).view(np.int8) + (keys > pivot).view(np.int8)
        part_sizes = (
            np.bincount(3 * group_ids + side, minlength=3 * len(sizes)).reshape(-1, 3).T
        )
        part_offsets = offsets + np.cumsum(part_sizes, axis=0) - part_sizes
        for part in range(3):
            order[concat_ranges(part_offsets[part], part_sizes[part])] = members[
                side == part
            ]
        part_levels = levels + np.array([[0], [1], [0]])
        unsorted = part_sizes > 1
        return part_offsets[unsorted], part_sizes[unsorted], part_levels[unsorted]


class _BlindTries:
    """One binary Patricia trie per group. Nodes store the branching bit position, not the prefix.

    ``links`` has two child slots per member, for the node created by its insertion, followed by one
    slot per root. A slot holds a node index or, for a leaf, the bitwise NOT of a member index.
    """

    def __init__(
        self, suffixes: Suffixes, starts: np.ndarray, sizes: np.ndarray, level: int
    ) -> None:
        self.suffixes = suffixes
        self.starts = starts
        self.sizes = sizes
        self.level = level
        self.first = lengths_to_offsets(sizes)[:-1]
        self.roots = 2 * len(starts) + np.arange(len(sizes))
        self.links = np.concatenate([np.zeros(2 * len(starts), int), ~self.first])
        self.parting_bit = np.zeros(len(starts), int)
        self.leaves = np.zeros(len(starts), int)
        groups = np.arange(len(sizes))
        for step in range(1, sizes.max()):
            groups = groups[sizes[groups] > step]
            self._insert(self.first[groups] + step, self.roots[groups])

    def _leaves_below(self, link: np.ndarray) -> np.ndarray:
        return np.where(link < 0, 1, self.leaves[link])

    def _descend(
        self, members: np.ndarray, slots: np.ndarray, stop_bit: np.ndarray | None = None
    ):
        """Advance ``slots`` in place along each member's bits until a leaf or ``stop_bit``.

        Each step yields the indices that advanced, the nodes visited and the branches taken.
        """
        active = np.arange(len(members))
        while len(active):
            node = self.links[slots[active]]
            can_descend = node >= 0
            if stop_bit is not None:
                can_descend &= self.parting_bit[node] < stop_bit[active]
            active = active[can_descend]
            node = node[can_descend]
            side = self.suffixes.bit(
                self.starts[members[active]], self.parting_bit[node]
            )
            slots[active] = 2 * node + side
            yield active, node, side

    def _insert(self, members: np.ndarray, roots: np.ndarray) -> None:
        slots = roots.copy()
        for _ in self._descend(members, slots):
            pass
        leaf_starts = self.starts[~self.links[slots]]
        bit = self.suffixes.first_difference(
            self.starts[members], leaf_starts, self.level
        )
        # A suffix equal to its leaf needs no new node: traversal always ends at that leaf.
        members = members[bit >= 0]
        slots = roots[bit >= 0]
        bit = bit[bit >= 0]
        for _, node, _ in self._descend(members, slots, bit):
            self.leaves[node] += 1
        side = self.suffixes.bit(self.starts[members], bit)
        subtree = self.links[slots]
        self.links[2 * members + side] = ~members
        self.links[2 * members + 1 - side] = subtree
        self.parting_bit[members], self.leaves[members] = (
            bit,
            self._leaves_below(subtree) + 1,
        )
        self.links[slots] = members

    def ranks(self) -> np.ndarray:
        """Return ranks ordered by group and then by suffix. Equal suffixes in a group share a rank."""
        ranks = np.repeat(self.first, self.sizes)
        slots = np.repeat(self.roots, self.sizes)
        for active, node, side in self._descend(np.arange(len(self.starts)), slots):
            ranks[active] += side * self._leaves_below(self.links[2 * node])
        return ranks
