"""Remove substrings that also occur in an earlier document, using a distributed suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum
hash of its substrings of about half that length. Equal windows have equal anchors, so the suffix
array can be partitioned into buckets by anchor. Adjacent windows usually share an anchor, so they
are shuffled together as a *run*.

The texts are shuffled once, into blocks, followed by four rounds of packed messages:

1. Blocks send their distinct anchors to the buckets, as four-byte keys.
2. Buckets return the anchors found in multiple documents. Only their windows can be duplicates.
3. Blocks send the runs of windows for those anchors, deduplicated within the block.
4. Buckets deep-shallow sort these suffixes and return the windows found in an earlier document.

A long text is split into segments, which are distributed across blocks and reassembled at the end.
Each segment overlaps its neighbours by a margin, so it contains every window covering a byte it owns.

Hashes are used only for partitioning: every removal is verified by byte comparison. The search is a
single Spark plan of deterministic steps, so partitions on a lost executor can be recomputed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namepulse.llm import ragged
from namepulse.llm.frames import (
    PassthroughColumns,
    build_arrow_table,
    bytes_or_empty,
    id_rank,
    let,
    get_shuffle_partitions,
    text_or_empty,
)
from namepulse.llm.suffix_sort import Suffixes
from namepulse.sources.workspace import ship_package

BLOCK_BYTES = 8 * 2**20
SEGMENT_BYTES = BLOCK_BYTES // 4
# To limit skew, windows of anchors more frequent than this are partitioned by their full hash.
HOT_ANCHOR_USES = 100_000

# A shuffle has one part per pair of map and reduce tasks. Allow about this many per block.
_SHUFFLE_PARTS_PER_BLOCK = 256

# Maximum windows per run: duplicates are reported as a bitmask with one bit per window.
_RUN_WINDOWS = 32
# Batch sizes that keep each step's arrays in the CPU cache.
_HASH_BATCH_SIZE = _COPIED_AT_ONCE = 2**15
_SORT_BATCH_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


class _MessageType:
    """A message schema: numeric records packed into one row per sender and receiver."""

    def __init__(self, **fields: type) -> None:
        self.fields = fields
        self.ddl = ", ".join(
            ["block int, sender int", *(f"{name} binary" for name in fields)]
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **records: np.ndarray
    ) -> pa.Table:
        """Serialize records into one row per receiver. They must be sorted by ``receivers``."""
        starts = ragged.run_starts(receivers)
        offsets = np.append(starts, len(receivers))
        columns = {"block": receivers[starts].astype(np.int32)}
        columns["sender"] = np.full(len(starts), sender, np.int32)
        for name, dtype in self.fields.items():
            packed = ragged.binary_rows(records[name].astype(dtype), offsets)
            columns[name] = packed.cast(pa.binary())
        return pa.table(columns)

    def unpack(self, messages: pa.Table) -> list[np.ndarray]:
        """Deserialize messages into an array of senders followed by one array per field."""
        fields = []
        for name, dtype in self.fields.items():
            data, offsets = ragged.flatten_bytes(messages[name])
            fields.append(data.view(dtype))
        counts = np.diff(offsets) // fields[-1].itemsize
        return [np.repeat(messages["sender"].to_numpy(), counts), *fields]


_ANCHOR_MESSAGE = _MessageType(key=np.uint32, uses=np.uint32, in_several=np.bool_)
_SHARED_KEY_MESSAGE = _MessageType(key=np.uint32, hot=np.bool_)
_RUN_MESSAGE = _MessageType(
    key=np.uint32, rank=np.int64, start=np.uint32, windows=np.uint8, settled=np.bool_
)
_DUPLICATE_MESSAGE = _MessageType(start=np.uint32, mask=np.uint32)


@dataclass(frozen=True)
class _Segments:
    """Splits texts into overlapping segments and reassembles their results.

    Each segment owns ``size`` bytes starting at its ``offset`` and includes up to ``margin`` bytes
    of overlap on either side. A text of at most ``size`` bytes is a single segment.
    """

    size: int
    margin: int

    def cut(self, text: Column) -> Column:
        """Split a text into an array of ``(offset, text)`` structs."""

        def build_segment(full_text: Column, offset: Column) -> Column:
            left_margin = F.least(offset, F.lit(self.margin))
            segment_text = F.substring(
                full_text,
                offset - left_margin + 1,
                left_margin + self.size + self.margin,
            )
            return F.struct(offset.alias("offset"), segment_text.alias("text"))

        def build_segments(full_text: Column) -> Column:
            offsets = F.sequence(
                F.lit(0), F.octet_length(full_text) - 1, F.lit(self.size)
            )
            return F.transform(offsets, lambda offset: build_segment(full_text, offset))

        return let(text, build_segments)

    def owned(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's start and stop offsets within the block, excluding the margins."""
        starts = block.offsets[:-1] + np.minimum(
            block.rows["offset"].to_numpy(), self.margin
        )
        return starts, np.minimum(starts + self.size, block.offsets[1:])

    @staticmethod
    def join(results: DataFrame) -> DataFrame:
        """Aggregate per-segment results into one row per ``rank`` and ``digest``."""
        segment = F.struct(
            "offset", "n_removed", "spans", F.col("kept").cast("string").alias("kept")
        )
        grouped_df = results.groupBy("rank", "digest").agg(
            F.sort_array(F.collect_set(segment)).alias("parts")
        )
        spans = F.flatten("parts.spans")
        kept = F.concat_ws("", "parts.kept").cast("binary")
        # Merge spans across segment boundaries, where one stops exactly as the next starts.
        starts = F.array_except(spans["start"], spans["stop"]).alias("start")
        stops = F.array_except(spans["stop"], spans["start"]).alias("stop")
        n_removed = F.aggregate(
            "parts.n_removed", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return grouped_df.select(
            "rank",
            "digest",
            n_removed.alias("n_removed"),
            F.arrays_zip(starts, stops).alias("spans"),
            kept.alias("kept"),
        )


class _Block:
    """A block's concatenated texts, sorted so the layout is independent of input row order."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.text, self.offsets = ragged.flatten_bytes(self.rows["text"])
        self.ranks = self.rows["rank"].to_numpy()
        self.words = np.ndarray(
            max(len(self.text) - 7, 0), "<u8", self.text, strides=(1,)
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Copy the given byte ranges, which may overlap, into a binary array."""
        offsets = ragged.lengths_to_offsets(lengths)
        buffer = np.empty(offsets[-1], np.uint8)
        for start, stop in ragged.iter_row_slices(offsets, _COPIED_AT_ONCE):
            positions = ragged.concat_ranges(starts[start:stop], lengths[start:stop])
            np.take(
                self.text,
                positions,
                out=buffer[offsets[start] : offsets[stop]],
                mode="clip",
            )
        return ragged.binary_rows(buffer, offsets)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class _DuplicateSearch:
    """The per-block and per-bucket stages of the search. ``blocks`` is also the bucket count."""

    length: int
    blocks: int
    hot_uses: int
    segments: _Segments

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to addresses: the bucket id in the high 32 bits and a key in the low 32."""
        mixed = ragged.mix64(hashes)
        bucket = (mixed >> np.uint64(32)) % np.uint64(self.blocks)
        return (bucket << np.uint64(32) | mixed & np.uint64(2**32 - 1)).view(np.int64)

    def _runs(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and address of each run of windows sharing an anchor."""
        anchor_words = max(1, self.length // 16)
        window_count = max(len(block.text) - self.length + 1, 0)
        boundaries = np.unique([block.offsets, block.offsets - self.length + 1])
        starts = [np.zeros(0, int)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, window_count, _HASH_BATCH_SIZE):
            stop = min(start + _HASH_BATCH_SIZE, window_count)
            words = block.words[start : stop + self.length - 8] * _HASH_MULTIPLIER
            words ^= words >> np.uint64(32)
            hashes = words * _HASH_MULTIPLIER
            for word_idx in range(1, anchor_words):
                hashes = (hashes[:-8] + words[8 * word_idx :]) * _HASH_MULTIPLIER
            min_hashes = _sliding_minimum(hashes, self.length - 8 * anchor_words + 1)
            is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
            is_run_start[
                boundaries[slice(*np.searchsorted(boundaries, [start, stop]))] - start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            starts.append(start + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        windows = np.diff(starts, append=window_count)
        within_row = starts + self.length <= block.offsets[block.row_at(starts) + 1]
        return (
            starts[within_row],
            windows[within_row],
            self._address(anchors[within_row]),
        )

    def announce(self, key: tuple, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        starts, _, addresses = self._runs(block)
        order = np.argsort(addresses)
        addresses = addresses[order]
        ranks = block.ranks[block.row_at(starts)][order]
        group_starts = ragged.run_starts(addresses)
        return _ANCHOR_MESSAGE.pack(
            key[0].as_py(),
            addresses[group_starts] >> 32,
            key=addresses[group_starts],
            uses=np.diff(group_starts, append=len(addresses)),
            in_several=np.minimum.reduceat(ranks, group_starts)
            < np.maximum.reduceat(ranks, group_starts),
        )

    def find_shared(self, key: tuple, messages: pa.Table) -> pa.Table:
        senders, keys, counts, in_multiple_docs = _ANCHOR_MESSAGE.unpack(messages)
        order = np.argsort(keys)
        group_starts = ragged.run_starts(keys[order])
        sizes = np.diff(group_starts, append=len(keys))
        is_shared = np.repeat(
            (sizes > 1) | in_multiple_docs[order[group_starts]], sizes
        )
        is_hot = np.repeat(
            np.add.reduceat(counts[order], group_starts, dtype=int) > self.hot_uses,
            sizes,
        )
        order = order[is_shared]
        is_hot = is_hot[is_shared]
        by_sender = np.argsort(senders[order])
        order = order[by_sender]
        is_hot = is_hot[by_sender]
        return _SHARED_KEY_MESSAGE.pack(
            key[0].as_py(), senders[order], key=keys[order], hot=is_hot
        )

    def _follows_a_copy(
        self, block: _Block, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Flag runs that also occur in an earlier document of this block. ``starts`` must be sorted."""
        ranks = block.ranks[block.row_at(starts)]
        encoded = block.excerpts(starts, windows + self.length - 1).dictionary_encode()
        codes = encoded.indices.to_numpy()
        return _min_by_group(ranks, codes, len(encoded.dictionary))[codes] < ranks

    def _window_addresses(self, block: _Block, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, self.length - 8, 8), self.length - 8]:
            hashes = ragged.mix64(hashes + block.words[starts + offset])
        return self._address(hashes)

    def send_runs(self, key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, block_id = _Block(rows), key[0].as_py()
        buckets, keys, is_hot = _SHARED_KEY_MESSAGE.unpack(answers)
        starts, windows, addresses = self._runs(block)
        shared_addresses = pa.array(buckets.astype(np.int64) << 32 | keys)
        match_idx = (
            pc.index_in(pa.array(addresses), shared_addresses).fill_null(-1).to_numpy()
        )
        candidates = np.flatnonzero(match_idx >= 0)
        run_idx, starts, windows = _split_runs(
            starts[candidates], windows[candidates], _RUN_WINDOWS
        )
        addresses, is_hot = (
            addresses[candidates[run_idx]],
            is_hot[match_idx[candidates[run_idx]]],
        )
        is_local_dup = self._follows_a_copy(block, starts, windows)
        if (is_hot := is_hot & ~is_local_dup).any():
            run_idx, starts, windows = _split_runs(
                starts, windows, np.where(is_hot, 1, _RUN_WINDOWS)
            )
            addresses, is_local_dup, is_hot = (
                addresses[run_idx],
                is_local_dup[run_idx],
                is_hot[run_idx],
            )
            addresses[is_hot] = self._window_addresses(block, starts[is_hot])
            is_local_dup[is_hot] = self._follows_a_copy(
                block, starts[is_hot], windows[is_hot]
            )
        # Duplicates within the block need no sorting, so route them back through its own bucket.
        addresses[is_local_dup] = block_id << 32
        order = np.argsort(addresses)
        ranks = block.ranks[block.row_at(starts)][order]
        addresses, starts, windows, is_local_dup = (
            values[order] for values in (addresses, starts, windows, is_local_dup)
        )
        messages = _RUN_MESSAGE.pack(
            block_id,
            addresses >> 32,
            key=addresses,
            rank=ranks,
            start=starts,
            windows=windows,
            settled=is_local_dup,
        )
        run_texts = block.excerpts(
            starts, np.where(is_local_dup, 0, windows + self.length - 1)
        )
        text, offsets = ragged.flatten_bytes(run_texts)
        bucket_offsets = offsets[
            np.append(ragged.run_starts(addresses >> 32), len(addresses))
        ]
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(text[start:stop])
            for start, stop in zip(bucket_offsets, bucket_offsets[1:])
        ]
        return messages.append_column("text", pa.array(payloads, pa.binary()))

    def find_repeats(self, key: tuple, messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("sender")
        senders, keys, ranks, starts, windows, is_local_dup = _RUN_MESSAGE.unpack(
            messages
        )
        windows = windows.astype(int)
        decompress = zstandard.ZstdDecompressor().decompress
        text = b"".join(decompress(payload.as_buffer()) for payload in messages["text"])
        candidates = np.flatnonzero(~is_local_dup)
        offsets = ragged.lengths_to_offsets(windows[candidates] + self.length - 1)
        runs = ragged.binary_rows(
            np.frombuffer(text, np.uint8), offsets
        ).dictionary_encode()
        codes = runs.indices.to_numpy()
        min_ranks = _min_by_group(ranks[candidates], codes, len(runs.dictionary))
        run_keys = _min_by_group(
            keys[candidates].astype(int), codes, len(runs.dictionary)
        )
        duplicate_masks = self._repeated_windows(runs.dictionary, run_keys, min_ranks)
        # All windows of a run are duplicates, except in the earliest document containing the run.
        masks = (1 << windows) - 1
        is_earliest = min_ranks[codes] == ranks[candidates]
        masks[candidates[is_earliest]] = duplicate_masks[codes[is_earliest]]
        has_dups = masks != 0
        return _DUPLICATE_MESSAGE.pack(
            key[0].as_py(),
            senders[has_dups],
            start=starts[has_dups],
            mask=masks[has_dups],
        )

    def _repeated_windows(
        self, runs: pa.Array, keys: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per distinct run of the windows also in an earlier document's run."""
        text, offsets = ragged.flatten_bytes(runs)
        suffixes = Suffixes(text, self.length)
        windows = np.diff(offsets) - self.length + 1
        by_key = np.argsort(keys)
        sizes = np.diff(ragged.run_starts(keys[by_key]), append=len(keys))
        by_key = by_key[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        run_offsets = ragged.lengths_to_offsets(sizes)
        window_offsets = ragged.lengths_to_offsets(windows[by_key])[run_offsets]
        masks = np.zeros(len(keys), int)
        for start, stop in ragged.iter_row_slices(window_offsets, _SORT_BATCH_SIZE):
            batch = by_key[run_offsets[start] : run_offsets[stop]]
            run_idx = np.repeat(batch, windows[batch])
            shift = ragged.concat_ranges(0, windows[batch])
            order, tied = suffixes.sort(
                offsets[run_idx] + shift, np.diff(window_offsets[start : stop + 1])
            )
            sorted_ranks = ranks[run_idx[order]]
            tie_starts = np.flatnonzero(~tied)
            min_ranks = np.minimum.reduceat(sorted_ranks, tie_starts)
            duplicates = order[
                np.repeat(min_ranks, np.diff(tie_starts, append=len(sorted_ranks)))
                < sorted_ranks
            ]
            np.add.at(masks, run_idx[duplicates], 1 << shift[duplicates])
        return masks

    def spans(
        self, block: _Block, answers: pa.Table, whole_characters: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicate windows into maximal spans of owned bytes; return their starts and stops."""
        _, starts, masks = _DUPLICATE_MESSAGE.unpack(answers)
        order = np.argsort(starts)
        starts, masks = starts[order].astype(int), masks[order].astype(int)
        # XOR each mask with itself shifted by one to find where ranges of set bits start and stop.
        edges = (masks ^ masks << 1).astype("<u8").view(np.uint8)
        edges = np.flatnonzero(np.unpackbits(edges, bitorder="little").view(bool))
        edges = starts[edges >> 6] + (edges & 63)
        starts, stops = edges[::2], edges[1::2] + self.length - 1
        rows = block.row_at(starts)
        for _ in range(3 * whole_characters):
            starts = starts - (block.text[starts] >> 6 == 2)
            stops = stops + (block.text[stops % len(block.text)] >> 6 == 2)
        owned_starts, owned_stops = self.segments.owned(block)
        starts, stops = np.maximum(starts, owned_starts[rows]), np.minimum(
            stops, owned_stops[rows]
        )
        starts, stops, rows = (
            values[starts < stops] for values in (starts, stops, rows)
        )
        breaks = np.flatnonzero((starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1]))
        return np.append(starts[:1], starts[breaks + 1]), np.append(
            stops[breaks], stops[-1:]
        )


def _split_runs(starts: np.ndarray, windows: np.ndarray, max_windows: np.ndarray | int):
    """Split runs into chunks of at most ``max_windows``; return run indices, starts and sizes."""
    chunk_counts = -(-windows // max_windows)
    run_idx = ragged.owners(chunk_counts)
    max_windows = np.broadcast_to(max_windows, len(starts))
    offsets = ragged.concat_ranges(0, chunk_counts) * max_windows[run_idx]
    return (
        run_idx,
        starts[run_idx] + offsets,
        np.minimum(windows[run_idx] - offsets, max_windows[run_idx]),
    )


def _min_by_group(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    minimums = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _remove_spans(
    block: _Block, segments: _Segments, starts: np.ndarray, stops: np.ndarray
) -> list:
    """Remove the spans from each row's owned bytes and return the ``_RESULT_SCHEMA`` columns."""
    (owned_starts, owned_stops), row_idx = segments.owned(block), block.row_at(starts)
    span_offsets = np.searchsorted(starts, block.offsets)
    n_removed = np.diff(ragged.lengths_to_offsets(stops - starts)[span_offsets])
    edges = np.sort(np.concatenate([owned_starts, starts, stops, owned_stops]))
    range_lengths = np.diff(edges, prepend=0, append=len(block.text))
    kept_bytes = block.text[
        np.repeat(np.arange(len(range_lengths)) % 2 == 1, range_lengths)
    ]
    base_offsets = owned_starts - block.rows["offset"].to_numpy()
    spans = [pa.array(edge - base_offsets[row_idx]) for edge in (starts, stops)]
    return [
        owned_stops - owned_starts,
        n_removed,
        ragged.list_rows(
            pa.StructArray.from_arrays(spans, ["start", "stop"]), span_offsets
        ),
        ragged.binary_rows(
            kept_bytes,
            ragged.lengths_to_offsets(owned_stops - owned_starts - n_removed),
        ),
    ]


def task_count(num_blocks: int, at_least: int) -> int:
    """Scale tasks with the square root of the block count, so shuffle parts grow only linearly.

    A task processes its blocks one at a time, so this does not affect its memory usage.
    """
    return min(
        num_blocks, max(math.isqrt(_SHUFFLE_PARTS_PER_BLOCK * num_blocks), at_least)
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes found in a document with a smaller id.

    Returns the ``keep`` columns (by default all except the text) plus ``n_bytes``, ``n_removed``,
    the maximal removed ``spans`` as byte offsets, and the ``kept`` bytes. With ``whole_characters``,
    spans are expanded to character boundaries, so that ``kept`` is valid UTF-8.

    Matches are evaluated against the original input and never cross document boundaries. Duplicates
    within a document, or between rows with the same id, are retained. Null text is treated as
    empty, null ids sort last, every row is returned, and empty input gives empty output. Very long
    texts are split into segments and searched in parallel, with the same result. Existing columns
    with the same names as the added ones are replaced.
    """
    if min_length < 8:
        raise ValueError("min_length must be 8 or more")
    spark = docs.sparkSession
    ship_package(spark)
    size = F.octet_length(text_or_empty(text))
    total_bytes, max_bytes = (
        value or 0 for value in docs.agg(F.sum(size + 16), F.max(size)).first()
    )
    num_blocks = max(-(-total_bytes // BLOCK_BYTES), get_shuffle_partitions(spark))
    # Expanding to UTF-8 character boundaries can extend a window by up to three bytes.
    segments = _Segments(SEGMENT_BYTES, min_length + 3)
    search = _DuplicateSearch(min_length, num_blocks, HOT_ANCHOR_USES, segments)
    num_tasks = task_count(num_blocks, get_shuffle_partitions(spark))
    keep = [name for name in docs.columns if name != text] if keep is None else keep
    passthrough = PassthroughColumns.of(docs, _RESULT_SCHEMA, keep)

    def group_by_block(rows: DataFrame):
        return rows.repartitionById(num_tasks, "block").groupBy("block")

    rank = id_rank(doc_id).alias("rank")
    text_bytes = bytes_or_empty(text)
    rows = docs.where(size <= segments.size).select(
        rank, F.lit(0).alias("offset"), text_bytes.alias("text"), *passthrough.columns
    )
    long_docs = docs.where(size > segments.size)
    digest = F.sha2(text_bytes, 256).alias("digest")
    if max_bytes > segments.size:
        segments_df = long_docs.select(rank, digest, text_bytes.alias("whole"))
        segments_df = segments_df.select(
            "rank", "digest", F.inline(segments.cut(F.col("whole")))
        )
        rows = rows.unionByName(segments_df, allowMissingColumns=True)
    block_id = F.pmod(F.xxhash64("rank", "offset", "text"), F.lit(num_blocks)).cast(
        "int"
    )
    # All passes over the blocks reuse the same shuffle output, which Spark writes once.
    blocks = group_by_block(rows.select(block_id.alias("block"), "*"))
    anchors_df = blocks.applyInArrow(
        lambda key, rows: search.announce(key, rows), _ANCHOR_MESSAGE.ddl
    )
    shared_keys_df = group_by_block(anchors_df).applyInArrow(
        lambda key, messages: search.find_shared(key, messages), _SHARED_KEY_MESSAGE.ddl
    )
    runs_df = blocks.cogroup(group_by_block(shared_keys_df)).applyInArrow(
        lambda key, rows, messages: search.send_runs(key, rows, messages),
        f"{_RUN_MESSAGE.ddl}, text binary",
    )
    duplicates_df = group_by_block(runs_df).applyInArrow(
        lambda key, messages: search.find_repeats(key, messages), _DUPLICATE_MESSAGE.ddl
    )

    def build_results(column_names: Sequence[str], for_segments: bool) -> DataFrame:
        """Return ``column_names`` plus the result columns, for either short texts or segments."""
        spark_schema = StructType(
            [*(rows.schema[name] for name in column_names), *passthrough.added]
        )
        arrow_schema = to_arrow_schema(spark_schema.toNullable())

        def remove_duplicates(table: pa.Table, answers: pa.Table) -> pa.Table:
            block = _Block(table)
            added_columns = _remove_spans(
                block, segments, *search.spans(block, answers, whole_characters)
            )
            result = build_arrow_table(
                arrow_schema, [*block.rows.select(column_names).columns, *added_columns]
            )
            if "digest" not in table.column_names:
                return result
            return result.filter(
                pc.equal(block.rows["digest"].is_valid(), for_segments)
            )

        return blocks.cogroup(group_by_block(duplicates_df)).applyInArrow(
            remove_duplicates, spark_schema.toNullable()
        )

    result_df = build_results(passthrough.names, for_segments=False)
    if max_bytes > segments.size:
        metadata_df = long_docs.select(
            rank, digest, size.cast("long").alias("n_bytes"), *passthrough.columns
        )
        joined_df = segments.join(
            build_results(["rank", "digest", "offset"], for_segments=True)
        )
        joined_df = metadata_df.join(joined_df.hint("merge"), ["rank", "digest"])
        result_df = result_df.unionByName(joined_df.drop("rank", "digest"))
    return passthrough.restore(result_df)
