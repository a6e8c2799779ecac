"""Identify a text's language from its words, with character n-gram backoff for unknown words.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word is scored by its longest character n-grams seen in any language, backing off to shorter ones
(Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016).

The model counts all training texts and keeps the full vocabulary, so it is stored as two Spark
tables. Only the most frequent words are broadcast, in a fixed-size lookup table. They cover nearly
all of a text map-side, and the remaining words are scored with a join. Evidence is stored as an
integer in thousandths of a nat, so the result does not depend on which path scores a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namepulse.llm import ragged
from namepulse.llm.frames import (
    PassthroughColumns,
    split_batches_by_size,
    quoted_col,
    let,
    with_arrow_columns,
)
from namepulse.llm.pieces import Pieces, to_valid_utf8_bytes
from namepulse.operators.skew import HotKeys
from namepulse.sources.location import StoragePath
from namepulse.sources.workspace import Workspace, ship_package

UNDETERMINED = "und"
MAX_ORDER = 4
# The language list is collected to the driver, so training fails above this limit.
MAX_LANGUAGES = 10_000
# Size limits for the broadcast table: cells (words x languages) and words.
BROADCAST_CELLS = 2**20
_MAX_BROADCAST_WORDS = 2**18

_UNITS_PER_NAT = 1000
# Smoothing pseudo-count for a term unseen in a language, relative to the total over all languages.
_UNSEEN_COUNT = 0.5
# Longer runs of letters, as in scripts without spaces, are split into several words.
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]{0,31}")
_WHITESPACE_PATTERN = regex.compile(rb"[\x09-\x0D\x20]")
_TERMS_SCHEMA = "order int, term string, language int, evidence long"
_STRETCH_BYTES = 8 * 2**20
_COUNTS_SCHEMA = (
    "n_words long, evidence array<long>, rare array<string>, rare_counts array<long>"
)


def _iter_text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield row indices and text bytes in bounded chunks, splitting long texts at whitespace."""
    data, offsets = ragged.flatten_bytes(texts)
    matches = (
        _WHITESPACE_PATTERN.search(data, pos)
        for pos in range(_STRETCH_BYTES, len(data), _STRETCH_BYTES)
    )
    boundaries = np.unique(
        [0, *(match.start() for match in matches if match), len(data)]
    )
    for start, stop in pairwise(boundaries):
        rows = np.flatnonzero((offsets[1:] > start) & (offsets[:-1] < stop))
        chunk_offsets = np.clip(offsets[rows[0] : rows[-1] + 2], start, stop)
        yield rows, ragged.binary_rows(data, chunk_offsets)


def _count_words(
    texts: pa.Array, group_ids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Count the words in each group of texts, one chunk at a time.

    Yields the chunk's vocabulary, and arrays of group ID, word ID and count, sorted by group.
    """
    for rows, chunk in _iter_text_chunks(texts):
        pieces = Pieces.of(chunk)
        piece_words = [
            _WORD_PATTERN.findall(piece.decode().lower())
            for piece in pieces.distinct.to_pylist()
        ]
        words = pa.array(
            chain.from_iterable(piece_words), pa.string()
        ).dictionary_encode()
        piece_offsets = ragged.lengths_to_offsets(
            np.fromiter(map(len, piece_words), np.int64)
        )
        word_ids, offsets = pieces.expand(words.indices.to_numpy(), piece_offsets)
        keys = np.sort(
            np.repeat(group_ids[rows].astype(np.int64) << 32, np.diff(offsets))
            | word_ids
        )
        starts = ragged.run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        yield words.dictionary, keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, 1, _STRETCH_BYTES):
        labels = batch["lang"].dictionary_encode()
        chunk_counts = _count_words(batch["text"], labels.indices.to_numpy())
        for words, label_ids, word_ids, counts in chunk_counts:
            columns = [labels.dictionary.take(label_ids), words.take(word_ids), counts]
            yield pa.record_batch(columns, names=["lang", "term", "count"])


def _explode_ngrams(words: DataFrame, order: int, min_length: int) -> DataFrame:
    """Explode the padded ``term`` into n-grams of ``order``, down to ``min_length`` at its end."""
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    n_positions = F.length("term") + 3 - min_length
    starts = words.filter(n_positions > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(1), n_positions))
    )
    return starts.withColumn("gram", F.substring(padded, F.col("start"), order))


def _count_ngrams(words: DataFrame, max_order: int) -> DataFrame:
    """Count n-grams per language, deriving lower orders from prefixes of the longest n-grams."""
    total = F.sum("count").alias("count")
    longest = _explode_ngrams(words, max_order, 1).groupBy("lang", "gram").agg(total)
    return (
        longest.withColumn("order", F.explode(F.sequence(F.lit(1), F.length("gram"))))
        .groupBy("order", F.left("gram", "order").alias("term"), "lang")
        .agg(total)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram evidence for ``languages``, which are sorted by descending word count.

    ``words`` and ``grams`` contain a ``term``, its ``order`` (0 for words), the index of a
    ``language`` it occurs in, and its ``evidence``: its log frequency in that language minus that
    of an unseen term.
    """

    languages: tuple[str, ...]
    words: DataFrame
    grams: DataFrame
    max_order: int = MAX_ORDER

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_order: int = MAX_ORDER,
        text: str = "text",
        lang: str = "lang",
    ) -> LanguageModel:
        """Fit the model on all rows with a non-null ``lang``. Rows are not deduplicated.

        Languages whose texts contain no letters are skipped. Empty input gives an empty model.
        """
        spark = docs.sparkSession
        workspace = Workspace(spark, "language-model")
        ship_package(spark)
        labelled = docs.select(
            quoted_col(lang).cast("string").alias("lang"),
            to_valid_utf8_bytes(text).alias("text"),
        ).filter(F.col("lang").isNotNull())
        partial_counts = labelled.mapInArrow(
            _count_by_language, "lang string, term string, count long"
        )
        grouped = partial_counts.groupBy(F.lit(0).alias("order"), "term", "lang")
        words = workspace.save(grouped.agg(F.sum("count").alias("count")))
        grams = workspace.save(_count_ngrams(words, max_order))
        totals = (
            words.union(grams)
            .groupBy("order", "lang")
            .agg(F.sum("count").alias("total"))
        )
        max_rows = MAX_LANGUAGES * (max_order + 1)
        totals = totals.limit(max_rows + 1).toArrow().to_pylist()
        if len(totals) > max_rows:
            raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
        by_size = sorted(
            (-row["total"], row["lang"]) for row in totals if row["order"] == 0
        )
        language_ids = {name: idx for idx, (_, name) in enumerate(by_size)}
        order_totals = np.bincount(
            [row["order"] for row in totals], [row["total"] for row in totals]
        )
        scales = spark.createDataFrame(
            [
                (
                    order,
                    name,
                    language_ids[name],
                    float(order_totals[order]) / (_UNSEEN_COUNT * total),
                )
                for order, name, total in map(dict.values, totals)
            ],
            "order int, lang string, language int, scale double",
        )
        scales = F.broadcast(workspace.save(scales.coalesce(1)))
        evidence = F.round(
            _UNITS_PER_NAT * F.log(F.col("count") * F.col("scale"))
        ).cast("long")
        words, grams = (
            counts.join(scales, ["order", "lang"]).select(
                "order", "term", "language", evidence.alias("evidence")
            )
            for counts in (words, grams)
        )
        return cls(
            tuple(language_ids), workspace.save(words), workspace.save(grams), max_order
        )

    def save(self, path: str) -> None:
        """Save the model. ``model.json`` is written last and serves as the commit marker."""
        root = StoragePath(self.words.sparkSession, path)
        self.words.write.parquet((root / "words").path)
        self.grams.write.parquet((root / "grams").path)
        (root / "model.json").publish_json(
            {"languages": self.languages, "order": self.max_order}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        root = StoragePath(spark, path)
        metadata = (root / "model.json").read_json()
        reader = spark.read.schema(_TERMS_SCHEMA)
        tables = (reader.parquet((root / name).path) for name in ("words", "grams"))
        return cls(tuple(metadata["languages"]), *tables, metadata["order"])

    def predict(
        self,
        docs: DataFrame,
        text: str = "text",
        keep: Sequence[str] | None = None,
        broadcast_cells: int = BROADCAST_CELLS,
    ) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, computed only from the row's full text.

        The score is the top language's normalized likelihood, with n words weighted as sqrt(n)
        because they are not independent. A text that is null or has no letters gets ``und`` with
        score 0, as does every text if the model is empty. Ties, such as for an unknown script, go
        to the language with the most training words. Long texts are processed in chunks, duplicate
        rows each get a prediction, and empty input gives empty output.

        The ``keep`` columns (default: all) are shuffled, so exclude the text unless you need it in
        the output. Existing columns with the same names as the added ones are replaced.
        """
        workspace = Workspace(docs.sparkSession, "languages")
        passthrough = PassthroughColumns.of(
            docs, "lang_pred string, score double", keep
        )
        input_df = docs.select(*passthrough.columns, quoted_col(text).alias("text"))
        partial_scores = self._tally(input_df, passthrough.names, broadcast_cells)
        partial_scores, metrics = workspace.save_measured(
            partial_scores.withColumn("row", F.monotonically_increasing_id()),
            rare=F.sum(F.size("rare")),
        )
        rare_words = partial_scores.select(
            "row", F.inline(F.arrays_zip("rare", "rare_counts"))
        )
        rare_words = rare_words.toDF("row", "term", "count")
        word_evidence = self._word_evidence(
            rare_words.select("term").distinct(), workspace
        )
        hot_keys = HotKeys.find(rare_words, "term", metrics.get("rare") or 0)
        rare_evidence = (
            hot_keys.join(
                rare_words, word_evidence.hint("shuffle_hash"), ["term"], ["row"]
            )
            .groupBy("row", "language")
            .agg(F.sum(F.col("count") * F.col("evidence")).alias("evidence"))
            .groupBy("row")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("language", "evidence"))
                ).alias("more")
            )
        )
        evidence = F.transform(
            "evidence",
            lambda x, i: x + F.coalesce(F.try_element_at("more", i), F.lit(0)),
        )
        joined = partial_scores.join(rare_evidence.hint("merge"), "row", "left")
        prediction = let(
            evidence, lambda summed: self._verdict(summed, F.col("n_words"))
        )
        return passthrough.restore(
            joined.select(*passthrough.names, F.inline(F.array(prediction)))
        )

    def _verdict(self, evidence: Column, n_words: Column) -> Column:
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        max_evidence = F.array_max(evidence)
        temperature = _UNITS_PER_NAT * F.sqrt(n_words)
        odds = F.transform(evidence, lambda x: F.exp((x - max_evidence) / temperature))
        score = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
        language = F.lit(list(self.languages))[
            F.array_position(evidence, max_evidence).cast("int") - 1
        ]
        prediction = F.struct(language.alias("lang_pred"), score.alias("score"))
        return F.when(n_words > 0, prediction).otherwise(undetermined)

    def _frequent_words(self, cells: int) -> tuple[pa.Array, np.ndarray]:
        """Return the most frequent words in any language and their word-by-language evidence.

        The cutoff comes from a histogram of the evidence, which has a few thousand distinct values.
        """
        max_words = min(cells // max(len(self.languages), 1), _MAX_BROADCAST_WORDS)
        by_word = self.words.groupBy("term").agg(F.max("evidence").alias("best"))
        cumulative_count = F.sum("count").over(Window.orderBy(F.desc("best")))
        histogram = (
            by_word.groupBy("best").count().withColumn("above", cumulative_count)
        )
        cutoff = (
            histogram.filter(F.col("above") <= max_words).agg(F.min("best")).first()[0]
        )
        top_terms = (
            self.words.filter(F.col("evidence") >= F.lit(cutoff))
            .select("term")
            .distinct()
        )
        entries = self.words.join(F.broadcast(top_terms), "term", "left_semi").toArrow()
        words = entries["term"].combine_chunks().dictionary_encode()
        matrix = np.zeros((len(words.dictionary), len(self.languages)), np.int32)
        matrix[words.indices.to_numpy(), entries["language"].to_numpy()] = entries[
            "evidence"
        ].to_numpy()
        return words.dictionary, matrix

    def _tally(self, docs: DataFrame, keep: Sequence[str], cells: int) -> DataFrame:
        """Add ``n_words``, the frequent words' ``evidence``, and the remaining ``rare`` words."""
        lookup = docs.sparkSession.sparkContext.broadcast(self._frequent_words(cells))

        def score_batch(texts: pa.Array) -> list:
            vocabulary, matrix = lookup.value
            n_rows = len(texts)
            n_words = np.zeros(n_rows, np.int64)
            evidence = np.zeros((n_rows, matrix.shape[1]), np.int64)
            rare_words = [pa.array([], pa.string())]
            rare_counts = [n_words[:0]]
            rare_rows = [n_words[:0]]
            for words, rows, word_ids, counts in _count_words(texts, np.arange(n_rows)):
                vocab_ids = (
                    pc.index_in(words, vocabulary).fill_null(-1).to_numpy()[word_ids]
                )
                is_frequent = vocab_ids >= 0
                np.add.at(n_words, rows, counts)
                offsets = np.searchsorted(rows[is_frequent], np.arange(n_rows + 1))
                vocab_ids = vocab_ids[is_frequent]
                weights = counts[is_frequent]
                for language, values in enumerate(matrix.T):
                    evidence[:, language] += ragged.row_sums(
                        values[vocab_ids] * weights, offsets
                    )
                rare_words.append(words.take(word_ids[~is_frequent]))
                rare_counts.append(counts[~is_frequent])
                rare_rows.append(rows[~is_frequent])
            offsets = np.searchsorted(np.concatenate(rare_rows), np.arange(n_rows + 1))
            return [
                n_words,
                ragged.list_rows(
                    evidence.ravel(), np.arange(n_rows + 1) * matrix.shape[1]
                ),
                ragged.list_rows(pa.concat_arrays(rare_words), offsets),
                ragged.list_rows(np.concatenate(rare_counts), offsets),
            ]

        return with_arrow_columns(
            docs,
            [to_valid_utf8_bytes("text")],
            _COUNTS_SCHEMA,
            score_batch,
            keep,
            _STRETCH_BYTES,
        )

    def _word_evidence(self, terms: DataFrame, workspace: Workspace) -> DataFrame:
        """Return ``term``, ``language`` and ``evidence`` for distinct words, including OOV ones.

        An OOV word gets the mean evidence of its n-grams seen in any language, at the highest
        order with a match. Only words that are still unmatched back off to the next lower order.
        """
        is_unknown = F.col("language").isNull()
        looked_up = terms.join(
            self.words.drop("order").hint("shuffle_hash"), "term", "left"
        )
        current, metrics = workspace.save_measured(
            looked_up, letters=_count_unknown_letters()
        )
        scored = current.filter(~is_unknown)
        for order in range(self.max_order, 0, -1):
            if not metrics.get("letters"):
                break
            unmatched = current.filter(is_unknown).select("term")
            grams = _explode_ngrams(unmatched, order, order).filter(
                F.col("gram") != " "
            )
            known_grams = self.grams.filter(F.col("order") == order).groupBy(
                F.col("term").alias("gram")
            )
            known_grams = known_grams.agg(
                F.collect_list(F.struct("language", "evidence")).alias("votes")
            )
            hot_keys = HotKeys.find(grams, "gram", 2 * metrics["letters"])
            by_word = hot_keys.join(grams, known_grams, ["gram"], ["term"]).groupBy(
                "term"
            )
            gram_evidence = by_word.agg(F.collect_list("votes").alias("votes"))
            means = (
                gram_evidence.select(
                    "term", F.size("votes").alias("grams"), F.inline(F.flatten("votes"))
                )
                .groupBy("term", "language", "grams")
                .agg(
                    F.call_function("div", F.sum("evidence"), F.col("grams")).alias(
                        "evidence"
                    )
                )
            )
            current, metrics = workspace.save_measured(
                unmatched.join(
                    means.drop("grams").hint("shuffle_hash"), "term", "left"
                ),
                letters=_count_unknown_letters(),
            )
            scored = scored.union(current.filter(~is_unknown))
        return scored


def _count_unknown_letters() -> Column:
    return F.sum(F.when(F.col("language").isNull(), F.length("term")))
