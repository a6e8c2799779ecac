"""Partial alignments of two tokenizations, computed per byte range of a text.

A shared boundary is an offset at which a token ends in both tokenizations. These boundaries split
the tokens into groups. Each token belongs to the range it ends in, so a range consists of an open
prefix up to its first shared boundary, closed groups, and an open suffix. Merging two adjacent
fragments closes the group between them. The merge is associative with the empty fragment as its
identity, so the fragments of a text can be combined in any order-preserving tree reduction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from namepulse.llm import histograms, ragged
from namepulse.llm.tokenizer_pair import TokenizerPair

# Delimiters in a serialized group: between ids, after the last id of A, after the last id of B.
_SEPARATORS = ",|;"
# Approximate bytes of text per slice when expanding encoded pieces into token sequences.
_SLICE_BYTES = 2**19

RUN_SCHEMA = (
    "stop_byte long, n_a long, n_b long, n_groups long, groups string, links binary"
)
SPAN_TYPE = "struct<stop_byte: long, a: array<int>, b: array<int>>"


class Span(NamedTuple):
    """The end offset of a byte range and the ids of the A and B tokens that end within it."""

    stop_byte: int = 0
    a: Sequence[int] = ()
    b: Sequence[int] = ()

    def then(self, other: Span) -> Span:
        stop = max(self.stop_byte, other.stop_byte)
        return Span(stop, (*self.a, *other.a), (*self.b, *other.b))


class Run(NamedTuple):
    """Consecutive closed groups, serialized as ``a1,a2|b1;a3|b2,b3``, and their link histogram."""

    stop_byte: int = 0
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: bytes = b""
    links: bytes = b""

    @classmethod
    def of_group(cls, group: Span, pair: TokenizerPair) -> Run:
        serialized = "|".join(",".join(map(str, ids)) for ids in (group.a, group.b))
        link = pair.link_numbers(np.array(group.a[-1:]), np.array(group.b[-1:]))
        packed = histograms.pack(link, np.ones(1, np.int64))
        return cls(
            group.stop_byte, len(group.a), len(group.b), 1, serialized.encode(), packed
        )


@dataclass(frozen=True)
class Fragment:
    """The mergeable alignment state of a byte range.

    If ``suffix`` is None, the range has no shared boundary and ``prefix`` holds all its tokens.
    Groups closed within a single range are final and stored separately as a ``Run``, so ``closed``
    holds only groups closed by merging. ``faithful`` is False if the tokens do not reproduce the
    original bytes, and this propagates to every merge that includes the fragment.
    """

    prefix: Span = Span()
    closed: tuple[Span, ...] = ()
    suffix: Span | None = None
    faithful: bool = True

    def __add__(self, right: Fragment) -> Fragment:
        if not (self.faithful and right.faithful):
            return Fragment(faithful=False)
        if self.suffix is None:
            return Fragment(self.prefix.then(right.prefix), right.closed, right.suffix)
        merged_span = self.suffix.then(right.prefix)
        if right.suffix is None:
            return Fragment(self.prefix, self.closed, merged_span)
        new_groups = (merged_span,) if merged_span.a else ()
        return Fragment(
            self.prefix, (*self.closed, *new_groups, *right.closed), right.suffix
        )


@cache
def _build_id_strings(vocab_size: int) -> pa.Array:
    return pa.array(
        [f"{n}{sep}" for n in range(vocab_size) for sep in _SEPARATORS],
        pa.large_binary(),
    )


class _AlignedBatch:
    """Both tokenizations of a batch of concatenated texts, and their alignment groups.

    ``bounds`` holds 0 and the end offset of every group. ``before`` holds each tokenization's
    cumulative token count at those offsets.
    """

    def __init__(self, pair: TokenizerPair, a: np.ndarray, b: np.ndarray) -> None:
        self.pair, self.ids = pair, (a, b)
        self.ends = [
            np.cumsum(lengths[ids]) for lengths, ids in zip(pair.lengths, self.ids)
        ]
        end_counts = np.zeros(self.ends[0][-1] + 1 if len(a) else 1, np.int8)
        end_counts[self.ends[0]] = 1
        end_counts[self.ends[1]] += 1
        is_group_end = [end_counts[ends] == 2 for ends in self.ends]
        last_a, last_b = map(np.flatnonzero, is_group_end)
        self.bounds = np.append(0, self.ends[0][last_a])
        self.before = np.append(0, last_a + 1), np.append(0, last_b + 1)
        self.links = a[last_a].astype(np.int64) << 32 | b[last_b]
        group_sizes = np.column_stack(
            [np.diff(offsets) for offsets in self.before]
        ).ravel()
        from_b = np.repeat(np.tile([False, True], len(last_a)), group_sizes)
        indices = np.empty(len(from_b), np.int32)
        indices[~from_b], indices[from_b] = (
            3 * a + is_group_end[0],
            3 * b + 2 * is_group_end[1],
        )
        id_strings = _build_id_strings(max(map(len, pair.lengths))).take(indices)
        self.written, string_offsets = ragged.flatten_bytes(id_strings)
        self.places = string_offsets[self.before[0] + self.before[1]]

    def _span(self, start: int, stop: int, shift: int) -> Span:
        if start == stop:
            return Span(stop + shift)
        slices = (
            slice(*np.searchsorted(ends, [start, stop], "right")) for ends in self.ends
        )
        return Span(
            stop + shift, *(tuple(ids[s].tolist()) for ids, s in zip(self.ids, slices))
        )

    def range(self, start: int, stop: int, shift: int) -> tuple[Fragment, Run]:
        """Align the tokens that end in ``(start, stop]``, adding ``shift`` to output offsets."""
        first = self.bounds.searchsorted(start)
        last = self.bounds.searchsorted(stop, "right") - 1
        if first > last:
            return Fragment(self._span(start, stop, shift)), Run()
        run_start = int(self.bounds[first])
        run_stop = int(self.bounds[last])
        links = np.sort(self.links[first:last])
        distinct_starts = ragged.run_starts(links)
        link_ids = self.pair.links.searchsorted(links[distinct_starts])
        run = Run(
            run_stop + shift,
            *(offsets[last] - offsets[first] for offsets in self.before),
            last - first,
            self.written[self.places[first] : self.places[last]][:-1].tobytes(),
            histograms.pack(link_ids, np.diff(distinct_starts, append=len(links))),
        )
        return (
            Fragment(
                self._span(start, run_start, shift),
                (),
                self._span(run_stop, stop, shift),
            ),
            run,
        )


def align_ranges(
    pair: TokenizerPair,
    texts: pa.Array,
    text_starts: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Iterator[tuple[Fragment, Run]]:
    """Yield the fragment and run of each byte range given by ``starts`` and ``stops``.

    Each of ``texts`` is a document substring that begins at its offset in ``text_starts``. It must
    cover its range and begin and end at the pair's split points, so that its tokens match those of
    the full document. Each distinct piece in the batch is tokenized only once.
    """
    pieces = pair.pieces(texts)
    encodings, is_lossless = pair.encode(pieces.distinct)
    codes, (_, offsets) = pieces.codes.to_numpy(), ragged.flatten_bytes(texts)
    is_lossy_row = ragged.row_sums(~is_lossless[codes], pieces.offsets) > 0
    for first, stop in ragged.iter_row_slices(offsets, _SLICE_BYTES):
        piece_offsets = pieces.offsets[first : stop + 1]
        valid_codes = codes[piece_offsets[0] : piece_offsets[-1]][
            np.repeat(~is_lossy_row[first:stop], np.diff(piece_offsets))
        ]
        ids = (
            ragged.flatten_bytes(enc.take(valid_codes))[0].view(np.int32)
            for enc in encodings
        )
        aligned = _AlignedBatch(pair, *ids)
        batch_offset = 0
        for row in range(first, stop):
            if is_lossy_row[row]:
                yield Fragment(faithful=False), Run()
                continue
            shift = int(text_starts[row]) - batch_offset
            yield aligned.range(
                int(starts[row]) - shift, int(stops[row]) - shift, shift
            )
            batch_offset += int(offsets[row + 1] - offsets[row])
