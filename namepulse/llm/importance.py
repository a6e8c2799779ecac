"""Sample documents that resemble a target corpus, by importance resampling on hashed n-grams.

Both corpora are modelled as bags of word n-grams, hashed into buckets. A document's weight is its
log-likelihood ratio under the two models. Adding Gumbel noise and taking the top k is equivalent to
sampling without replacement in proportion to the ratio (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).

Words and their offsets come from the tokenizers library's ``Split`` pre-tokenizer, which needs no
training. Each feature is an n-gram between two such offsets. Texts are read once and never
shuffled: each is reduced to a bucket histogram, used for both the corpus totals and the document's
weight. Logarithms are stored as integer thousandths, so sums do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from namepulse.llm import histograms, ragged
from namepulse.llm.frames import (
    PassthroughColumns,
    quoted_col,
    id_rank,
    with_arrow_columns,
)
from namepulse.llm.pieces import to_valid_utf8_bytes
from namepulse.operators.ordered import RangePartitionedRows
from namepulse.sources.workspace import Workspace

# Matches lowercase ASCII letters, digits and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UNITS_PER_NAT = 1000

# The splitter uses many times its input size in memory, so long texts are processed in chunks.
STRETCH_BYTES = 2**16

# CRC-32 lookup table, indexed by the low byte of the register.
_CRC32_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 2**32 - 1) for byte in range(256)], np.uint32
)
_SHORT_WORD_BYTES = 24

_RESULT_SCHEMA = "n_words long, n_features long, weight long, score long, rank long"


@cache
def _get_word_splitter() -> Split:
    return Split(Regex(WORD_PATTERN), "removed", invert=True)


def _word_offsets(text: bytes) -> Iterator[np.ndarray]:
    """Yield word (start, stop) offsets chunk by chunk, merging words that span chunk boundaries."""
    chunk_starts = list(range(0, len(text), STRETCH_BYTES))
    for i in range(1, len(chunk_starts)):
        while text[chunk_starts[i]] & 0xC0 == 0x80:
            chunk_starts[i] -= 1
    pending = np.zeros((0, 2), np.int64)
    for start, stop in pairwise([*chunk_starts, len(text)]):
        chunk = PreTokenizedString(text[start:stop].decode())
        _get_word_splitter().pre_tokenize(chunk)
        spans = chain.from_iterable(
            map(itemgetter(1), chunk.get_splits("original", "byte"))
        )
        words = np.concatenate(
            [pending, np.fromiter(spans, np.int64).reshape(-1, 2) + start]
        )
        if len(pending) and len(words) > 1 and words[1, 0] == start:
            words[1, 0] = words[0, 0]
            words = words[1:]
        n_complete = len(words) - (stop < len(text) and stop in words[-1:, 1])
        pending = words[n_complete:]
        yield words[:n_complete]


def _crc32_step(registers: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return _CRC32_TABLE.take(registers.astype(np.uint8) ^ next_bytes) ^ (registers >> 8)


def _update_crc32(crcs: np.ndarray, data: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Compute ``zlib.crc32(data[start:stop], crc)`` per span, without building n-gram strings.

    Short words are vectorized, one byte position at a time. The few long ones are hashed in a loop.
    """
    lengths = spans[:, 1] - spans[:, 0]
    steps = np.where(lengths > _SHORT_WORD_BYTES, 0, lengths).astype(np.uint8)
    order = np.argsort(steps, kind="stable")
    registers, starts = ~crcs[order], spans[order, 0]
    for byte_idx, first in enumerate(
        steps[order].searchsorted(np.arange(steps.max()), "right")
    ):
        registers[first:] = _crc32_step(
            registers[first:], data.take(starts[first:] + byte_idx)
        )
    updated = np.empty_like(crcs)
    updated[order] = ~registers
    for word_idx in np.flatnonzero(steps == 0):
        updated[word_idx] = zlib.crc32(data[slice(*spans[word_idx])], crcs[word_idx])
    return updated


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into buckets with CRC-32."""

    max_words: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.buckets < 1:
            raise ValueError("max_words and buckets must be positive")

    def _windows(
        self, text: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row index, n-gram buckets) for concatenated texts, chunk by chunk and in order.

        Each word gets one bucket per n-gram ending at it. The out-of-range sentinel
        ``self.buckets`` marks n-grams that would start before the word's text.
        """
        data = np.frombuffer(text, np.uint8)
        context = np.zeros((0, 2), np.int64)
        for chunk_words in _word_offsets(text):
            words = np.concatenate([context, chunk_words])
            rows = offsets.searchsorted(words[:, 0], "right") - 1
            buckets = np.full((len(words), self.max_words), self.buckets)
            crcs = np.zeros(len(words), np.uint32)
            for lag in range(min(self.max_words, len(words))):
                crcs = _update_crc32(crcs, data, words[lag:])
                same_row = rows[lag:] == rows[: len(crcs)]
                buckets[lag:, lag] = np.where(
                    same_row, crcs % self.buckets, self.buckets
                )
                crcs = ~_crc32_step(~crcs[:-1], np.uint8(ord(" ")))
            rows = rows[len(context) :]
            buckets = buckets[len(context) :]
            for start, stop in pairwise([*ragged.run_starts(rows), len(rows)]):
                yield rows[start], buckets[start:stop]
            context = words[max(len(words) - self.max_words + 1, 0) :]

    def _measure(self, texts: pa.Array) -> list[Sequence]:
        data, offsets = ragged.flatten_bytes(texts)
        joined_text = np.insert(data, offsets[1:], ord(" ")).tobytes().lower()
        ngrams = self._windows(joined_text, offsets + np.arange(len(offsets)))
        (n_words, n_features), packed = np.zeros((2, len(texts)), np.int64), [
            b""
        ] * len(texts)
        for row, chunks in groupby(ngrams, itemgetter(0)):
            counts = np.zeros(self.buckets, np.int64)
            for _, buckets in chunks:
                counts += np.bincount(buckets.ravel(), minlength=self.buckets + 1)[:-1]
                n_words[row] += len(buckets)
            n_features[row], packed[row] = counts.sum(), histograms.pack_table(counts)
        return [n_words, n_features, packed]

    def count(
        self, docs_df: DataFrame, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``n_words``, ``n_features`` and a packed ``histogram``, computed on the full text."""
        added_ddl = "n_words long, n_features long, histogram binary"
        return with_arrow_columns(
            docs_df, [to_valid_utf8_bytes(text)], added_ddl, self._measure, keep
        )


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to source frequency, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum()) + len(counts) for counts in (source, target)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and id, so task retries are deterministic."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    hash_value = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNITS_PER_NAT * F.log(-F.log((hash_value + 0.5) / 2.0**32)))


def resample(
    docs_df: DataFrame,
    target: DataFrame,
    share: Fraction | float = Fraction(5, 100),
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` to every document.

    Samples the fraction ``share`` (rounded down) of the documents with at least ``min_words``
    words. Sampled documents are ranked from 1 by descending score, with ties broken by ascending id
    and null ids last. All other documents have a null rank. The ``keep`` columns (default: all) go
    through the sort, so exclude the text unless it is needed in the output.

    Null or empty texts have no features and a weight of 0. Long texts are processed in bounded
    chunks and never truncated. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows are counted
    and ranked separately. An empty target is treated as a uniform distribution, and an empty input
    returns no rows. Output columns replace existing columns of the same name.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    workspace = Workspace(docs_df.sparkSession, "importance")
    passthrough = PassthroughColumns.of(docs_df, _RESULT_SCHEMA, keep)
    input_df = docs_df.select(
        *passthrough.columns,
        quoted_col(doc_id).alias("id"),
        quoted_col(text).alias("text"),
    )
    is_eligible = F.col("n_words") >= min_words
    counts_df, metrics = workspace.save_measured(
        features.count(input_df, keep=[*passthrough.names, "id"]),
        eligible=F.count_if(is_eligible),
    )
    log_ratios = bucket_log_ratios(
        histograms.total(counts_df, "histogram", features.buckets),
        histograms.total(
            features.count(target, text, keep=[]), "histogram", features.buckets
        ),
    )
    weighted_df = histograms.with_weighted_sums(
        counts_df,
        "histogram",
        {"weight": log_ratios},
        keep=counts_df.drop("histogram").columns,
    )
    scored_df = weighted_df.withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("id"), seed)
    )
    sort_keys = {
        "too_short": ~is_eligible,
        "cost": -F.col("score"),
        "id_rank": id_rank("id"),
    }
    scored_df = workspace.save(scored_df.withColumns(sort_keys))
    workspace.discard(counts_df)
    # The row id is only used to spread rows with duplicate ids across range partitions.
    numbered_df = scored_df.withColumn("row", F.monotonically_increasing_id())
    partitioned = RangePartitionedRows.of(
        numbered_df, workspace, [*sort_keys, "n_features", "row"]
    )
    workspace.discard(scored_df)
    rank = F.col("better") + 1
    sample_size = math.floor(Fraction(str(share)) * metrics.get("eligible", 0))
    ranked_df = partitioned.with_earlier_sum("better", F.lit(1)).rows
    return passthrough.restore(
        ranked_df.withColumn("rank", F.when(rank <= sample_size, rank))
    )
