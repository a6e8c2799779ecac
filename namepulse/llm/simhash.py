"""Group near-duplicate documents by the SimHash of their word shingles.

Texts are fingerprinted in a single pass without a shuffle. The fingerprints are deduplicated,
``hamming`` finds edges between similar ones, and each connected component forms a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.llm import ragged
from namepulse.llm.frames import (
    PassthroughColumns,
    bytes_or_empty,
    quoted_col,
    id_rank,
    with_arrow_columns,
)
from namepulse.llm.hamming import find_near_duplicate_edges
from namepulse.operators.graph import (
    Graph,
    explode_bidirectional_edges,
    connected_components,
)
from namepulse.operators.skew import HotKeys
from namepulse.sources.workspace import Workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Each bit is unpacked to a byte, and eight such byte counters are summed as one uint64.
# Summing at most 255 hashes at a time keeps the counters from overflowing.
_VOTE_BATCH_SIZE = 255
_SHINGLE_BATCH_SIZE = 2**16
_PORTION_BYTES = 2**20


def _iter_shingles(
    text: np.ndarray, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Split the text into chunks and yield the shingles that end in each chunk."""
    words, word_count = [], 0
    for start, stop in ragged.iter_byte_ranges(text, _PORTION_BYTES):
        new_words = text[start:stop].tobytes().lower().split()
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield zip(*(words[offset:] for offset in range(shingle_words)))
    if 0 < word_count < shingle_words:
        yield [words]


def _compute_simhash(text: np.ndarray, shingle_words: int) -> int:
    shingles = chain.from_iterable(_iter_shingles(text, shingle_words))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .view(np.uint64)
            .reshape(-1, 8)
        )
        partial_sums = np.add.reduceat(bits, np.arange(0, len(batch), _VOTE_BATCH_SIZE))
        bit_counts += partial_sums.view(np.uint8).sum(axis=0, dtype=np.int64)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def with_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``simhash`` column with the bits set in more than half of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0. Very long
    texts are processed in chunks, with bit counts accumulated across chunks.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be 1 or more")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        data, offsets = ragged.flatten_bytes(texts)
        bounds = pairwise(offsets.tolist())
        return [
            [
                _compute_simhash(data[start:stop], shingle_words)
                for start, stop in bounds
            ]
        ]

    return with_arrow_columns(
        docs, [bytes_or_empty(text)], "simhash long", compute_fingerprints, keep
    )


def simhash_to_hex(simhash: Column) -> Column:
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``simhash``, ``component_id`` and ``is_first`` for each row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. ``is_first`` marks the group's representative id and text. Blank texts are grouped
    like any others, duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    workspace = Workspace(docs.sparkSession, "simhash")
    texts_df = docs.select(
        quoted_col(doc_id).cast("long").alias("doc_id"),
        F.xxhash64(bytes_or_empty(text)).alias("text_hash"),
        quoted_col(text).alias("text"),
    )
    hashed_df, doc_stats = workspace.save_measured(
        with_simhash(texts_df, shingle_words, keep=["doc_id", "text_hash"]),
        rows=F.count("*"),
    )
    sort_key = F.struct(id_rank("doc_id").alias("rank"), "text_hash", "doc_id")
    distinct_df, fingerprint_stats = workspace.save_measured(
        hashed_df.groupBy(F.col("simhash").alias("entity")).agg(
            F.min(sort_key).alias("first")
        ),
        rows=F.count("*"),
    )
    num_fingerprints = fingerprint_stats.get("rows", 0)
    fingerprints_df = distinct_df.select(F.col("entity").alias("fingerprint"))
    edges_df = find_near_duplicate_edges(
        fingerprints_df, num_fingerprints, max_distance
    ).distinct()
    graph = Graph.of_edges(
        edges_df.select(
            explode_bidirectional_edges("high", "low"), F.lit(1).alias("weight")
        ),
        workspace,
    )
    components_df = workspace.save(
        connected_components(graph, distinct_df).join(distinct_df, "entity")
    )
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    fingerprint_groups_df = HotKeys.find(
        components_df, "component", num_fingerprints
    ).join(
        components_df.select(F.col("entity").alias("simhash"), "component"),
        representatives_df,
        ["component"],
        ["simhash"],
    )
    hot_keys = HotKeys.find(hashed_df, "simhash", doc_stats.get("rows", 0))
    return hot_keys.join(
        hashed_df, fingerprint_groups_df, ["simhash"], ["doc_id", "text_hash"]
    ).select(
        "doc_id",
        "text_hash",
        "simhash",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``."""
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    join_keys = ["rank", "text_hash"]
    representatives_df = (
        groups_df.filter("is_first")
        .select(id_rank("doc_id").alias("rank"), "text_hash")
        .distinct()
    )
    passthrough = PassthroughColumns.of(docs)
    keyed_df = docs.select(
        id_rank(doc_id).alias("rank"),
        F.xxhash64(bytes_or_empty(text)).alias("text_hash"),
        *passthrough.columns,
    )
    # dropDuplicates merges duplicates map-side before the shuffle, and the join reuses its partitioning.
    return passthrough.restore(
        keyed_df.dropDuplicates(join_keys).join(representatives_df, join_keys, "semi")
    )
