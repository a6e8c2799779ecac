"""Interleave sources so that every contiguous range of the mix stays close to target weights.

Each source's documents are shuffled once per pass, and their words are split into equal blocks.
The mix is a sequence of slots, one per block in the budget. Slot s maps to its van der Corput
point (s with its bits reversed) and is assigned to the source whose cumulative weight range
contains that point. A source's k-th slot holds its k-th block, and blocks without a slot are
dropped. Any prefix of n slots, including the full mix, matches the weights within O(log n) blocks.

Only one row per source is collected to the driver. No step puts a whole source in one task: slot
ranks are computed arithmetically, and cumulative word counts use equal-sized range partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.llm.frames import (
    WORD_PATTERN,
    PassthroughColumns,
    build_arrow_table,
    quoted_col,
    id_rank,
    get_shuffle_partitions,
    text_or_empty,
)
from namepulse.operators.ordered import RangePartitionedRows
from namepulse.sources.workspace import Workspace

BLOCK_WORDS = 2048
# A source misses its target by a block or two, so size blocks to give this many slots per source.
_SLOTS_PER_SOURCE = 512
# The sources table is collected and broadcast, so planning fails above this limit.
MAX_SOURCES = 100_000

_POINTS_PER_ROW = 4096
_PADDED_WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
_SOURCES_SCHEMA = pa.schema(
    {"source": pa.string(), "target": pa.float64()}
    | dict.fromkeys(
        ["source_no", "source_size", "first_point", "stop_point"], pa.int64()
    )
)

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_passes: int
) -> list[Fraction]:
    """Split ``budget`` by weight, capping sources at ``max_passes`` and reallocating the excess."""
    targets = [Fraction(0)] * len(sizes)
    shares = {i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0}
    remaining_weight = sum(shares.values())
    for i in sorted(shares, key=lambda i: sizes[i] / shares[i]):
        targets[i] = min(
            budget * shares[i] / remaining_weight, Fraction(max_passes * sizes[i])
        )
        budget = budget - targets[i]
        remaining_weight = remaining_weight - shares[i]
    return targets


def _count_prior_points(
    point: Column, first: Column, stop: Column, bits: int
) -> Column:
    """Count the slots before the slot of ``point`` whose points fall in ``[first, stop)``.

    An earlier slot shares this slot's high bits down to a bit that is set only in this slot. After
    bit reversal, such slots share their low bits, so their points are evenly spaced and can be
    counted by division.
    """

    def count_differing_at(bit: int) -> Column:
        low_bits = point.bitwiseAND(2**bit - 1)
        counts_below = [
            F.shiftright(bound - low_bits + (2 ** (bit + 1) - 1), bit + 1)
            for bound in (first, stop)
        ]
        return F.shiftright(point, bit).bitwiseAND(1) * (
            counts_below[1] - counts_below[0]
        )

    return sum(map(count_differing_at, range(bits)))


def _point_bits(n_slots: int) -> int:
    return max(1, (n_slots - 1).bit_length())


def _build_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Map each ``slot`` below ``n_slots`` to its source and its rank in that source (``block``).

    Points and cumulative weights are scaled to integers below a power of two. Bit reversal is its
    own inverse, so each source's slots can be derived from the points in its range.
    """
    bits = _point_bits(n_slots)
    first = F.col("first_point")
    stop = F.col("stop_point")
    point = F.col("point")
    row_stop = F.least(F.col("row_start") + _POINTS_PER_ROW, stop)
    slot = sum(
        F.shiftright(point, n).bitwiseAND(1) * 2 ** (bits - 1 - n) for n in range(bits)
    )
    return (
        sources.filter(first < stop)
        .withColumn(
            "row_start", F.explode(F.sequence(first, stop - 1, F.lit(_POINTS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(sources.sparkSession), "row_start")
        .withColumn("point", F.explode(F.sequence("row_start", row_stop - 1)))
        .withColumns(
            {"slot": slot, "block": _count_prior_points(point, first, stop, bits)}
        )
        .filter(F.col("slot") < n_slots)
        .select("slot", "source_no", "block")
    )


def _assign_blocks_to_slots(
    schedule: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    """Join blocks to their slots. Both sides grow with the corpus, so neither is broadcast."""
    joined = blocks.join(schedule.hint("merge"), ["source_no", "block"])
    position = F.col("slot") * block_words + F.col("offset")
    return joined.withColumn("position", position).drop("offset")


def _identity(doc_id: str, source: str, text: str) -> list[Column]:
    """Return the document key columns. Rows with the same key are interchangeable."""
    content_hash = F.xxhash64(
        F.to_json(F.array(quoted_col(source).cast("string"))), text_or_empty(text)
    )
    return [id_rank(doc_id).alias("rank"), content_hash.alias("content")]


@dataclass(frozen=True)
class MixPlan:
    """A mix plan, stored as materialized tables that contain no text.

    Each row of ``pieces`` covers ``n_words`` words of document ``row``, starting at ``first_word``,
    in pass ``pass_no``. The words belong to the source's ``block`` assigned to ``slot``, and start
    at word offset ``position`` in the mix.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame
    columns: tuple[str, str, str]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_passes: int = 3,
        block_words: int | None = None,
        seed: int = 0,
        doc_id: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> MixPlan:
        """Plan a mix of ``budget_share`` of all words, with at most ``max_passes`` per document.

        ``weights`` is either a mapping from source to weight (0 if missing), or a function that
        returns the weights for a list of sources sorted by code point, nulls last. A source
        contributes one block per assigned slot, so its last document may be truncated. The block
        size defaults to ``BLOCK_WORDS``, reduced if the budget is too small to get close to the
        targets at that size.

        A null text has no words and is never sampled, and a very long text spans many blocks. A
        null source is treated like any other, duplicate rows are separate documents, and empty
        input gives an empty mix. The result is deterministic for a given seed.
        """
        if (
            max_passes < 1
            or budget_share < 0
            or (block_words is not None and block_words < 1)
        ):
            raise ValueError(
                "max_passes and block_words must be positive, and no budget negative"
            )
        spark = docs.sparkSession
        workspace = Workspace(spark, "mix")
        documents = workspace.save(
            docs.select(
                quoted_col(doc_id).alias("doc_id"),
                quoted_col(source).cast("string").alias("source"),
                F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN))
                .cast("long")
                .alias("size"),
                *_identity(doc_id, source, text),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        sizes = dict(
            documents.groupBy("source")
            .agg(F.sum("size"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(sizes) > MAX_SOURCES:
            raise ValueError(
                f"cannot weigh more than {MAX_SOURCES} sources; group them first"
            )
        names = sorted(sizes, key=lambda name: (name is None, name))
        shares = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        budget = Fraction(budget_share) * sum(sizes.values())
        targets = allocate_budget(
            [sizes[name] for name in names], shares, budget, max_passes
        )
        total = sum(targets)
        n_active_sources = sum(target > 0 for target in targets)
        max_block_words = total // (_SLOTS_PER_SOURCE * max(n_active_sources, 1))
        block_words = block_words or min(max(max_block_words, 1), BLOCK_WORDS)
        n_slots = round(total / block_words)
        boundaries = [
            math.ceil(cumulative * 2 ** _point_bits(n_slots) / (total or 1))
            for cumulative in accumulate(targets, initial=0)
        ]
        columns = [names, map(float, targets), range(len(names)), map(sizes.get, names)]
        columns = [*map(list, columns), boundaries[:-1], boundaries[1:]]
        sources = spark.createDataFrame(build_arrow_table(_SOURCES_SCHEMA, columns))
        schedule = workspace.save(_build_schedule(sources, n_slots))
        slot_counts = F.broadcast(
            schedule.groupBy("source_no").agg(F.count("*").alias("slots"))
        )
        quota = F.least(F.col("slots") * block_words, F.col("source_size") * max_passes)
        rows = (
            _join_sources(documents, sources)
            .join(slot_counts, "source_no")
            .withColumn("quota", quota)
        )
        pieces = _assign_blocks_to_slots(
            schedule,
            _split_into_blocks(rows, block_words, seed, workspace),
            block_words,
        )
        return cls(documents, sources, workspace.save(pieces), (doc_id, source, text))

    def report(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, and source size and ``target``."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        rows = _join_sources(self.documents, self.sources).join(
            words_taken, "row", "left"
        )
        return rows.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mix from the planned ``docs``: one row per piece, ordered by ``position``.

        Documents are split at block boundaries, so even a very long one cannot crowd out other
        sources. The pieces from one full pass over a document concatenate to its text. All other
        columns are preserved, except an existing ``position`` column.
        """
        doc_id, source, text = self.columns
        piece = F.struct("position", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy("row", "rank", "content", "size").agg(
            F.collect_list(piece).alias("pieces"), F.min("n_words").alias("fewest")
        )
        join_keys = ["rank", "content"]
        passthrough = PassthroughColumns.of(docs, "position long")
        deduplicated = docs.select(
            *_identity(doc_id, source, text), *passthrough.columns
        ).dropDuplicates(join_keys)
        text_col = passthrough.names[
            [field.name for field in passthrough.fields].index(text)
        ]
        words = F.regexp_extract_all(text_col, F.lit(_PADDED_WORD_PATTERN), 0)
        joined = deduplicated.join(pieces_by_doc.hint("merge"), join_keys).withColumn(
            "words", F.when(F.col("fewest") < F.col("size"), words)
        )
        start = F.col("first_word").cast("int") + 1
        length = F.col("n_words").cast("int")
        piece_text = F.coalesce(
            F.array_join(F.slice("words", start, length), ""), text_col
        )
        pieces = joined.select("*", F.inline("pieces")).withColumn(text_col, piece_text)
        return passthrough.restore(pieces).orderBy("position")


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    return documents.join(lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _split_into_blocks(
    rows: DataFrame, block_words: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Concatenate each source's shuffled passes, up to its quota, and split them into blocks."""
    size, quota, start, block = map(F.col, ("size", "quota", "start", "block"))
    last_pass = F.expr("(quota - 1) div source_size")
    passes = rows.filter((size > 0) & (quota > 0)).select(
        *("source_no", "row", "rank", "content", "size", "quota"),
        F.explode(F.sequence(F.lit(0), last_pass)).alias("pass_no"),
    )
    shuffled = passes.withColumn(
        "draw", F.xxhash64(F.lit(seed), "pass_no", "rank", "content")
    )
    ordered = RangePartitionedRows.of(
        shuffled, workspace, ["pass_no", "draw", "row"], ["source_no"]
    )
    spans = ordered.with_earlier_sum("start", size).rows.filter(start < quota)
    spans = spans.withColumn("stop", F.least(start + size, quota))
    block_range = F.sequence(
        F.expr(f"start div {block_words}"), F.expr(f"(stop - 1) div {block_words}")
    )
    piece_start = F.greatest(start, block * block_words)
    return spans.withColumn("block", F.explode(block_range)).select(
        *("source_no", "block", "row", "rank", "content", "size", "pass_no"),
        (piece_start - start).alias("first_word"),
        (F.least("stop", (block + 1) * block_words) - piece_start).alias("n_words"),
        (piece_start - block * block_words).alias("offset"),
    )
