"""Align two tokenizations of the same texts for cross-tokenizer distillation.

A *group* is a minimal sequence of tokens from A and from B that cover the same bytes. A *link* is
the pair of its last A token and last B token. Both tokenizers see the text with a leading space.

A document of up to ``chunk_bytes`` is aligned as a single chunk, without a shuffle. Longer ones are
split into chunks of that size and repartitioned; their fragments are then merged by a tree reduce,
one shuffle per level (see ``fragments``). A task holds tokens for only one batch of chunks at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namepulse.llm import histograms
from namepulse.llm.fragments import (
    RUN_SCHEMA,
    SPAN_TYPE,
    Fragment,
    Run,
    Span,
    align_ranges,
)
from namepulse.llm.frames import (
    PassthroughColumns,
    build_arrow_table,
    split_batches_by_size,
    quoted_col,
)
from namepulse.llm.tokenizer_pair import TokenizerPair
from namepulse.operators.skew import repartition_across_tasks
from namepulse.sources.workspace import Workspace, ship_package

CHUNK_BYTES = 2**15
FAN_IN = 32

# Larger batches contain more duplicate words, which makes them cheaper to tokenize.
_BATCH_BYTES = 12 * 2**20
_ROWS_PER_OUTPUT = 128

_SUMMARY_SCHEMA = (
    "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
)
_SUPPORT_SCHEMA = "n_links long, n_best long, count_sum long"
_DEFAULTS_BY_TYPE = {"long": 0, "string": "", "binary": b""}
_CHUNK_SCHEMA = (
    "document long, node long, origin long, start long, stop long, text binary"
)
_FRAGMENT_SCHEMA = (
    f"document long, node long, prefix {SPAN_TYPE}, closed array<{SPAN_TYPE}>, suffix {SPAN_TYPE}, "
    "faithful boolean"
)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _batches(rows: Iterable[Sequence], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches, kept small as groups are several times their text's size."""
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_OUTPUT)):
        yield from build_arrow_table(schema, zip(*batch_rows)).to_batches()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_OUTPUT):
            yield from batch.slice(offset, _ROWS_PER_OUTPUT).to_pylist()


def _fragment_to_tuple(fragment: Fragment) -> tuple:
    return fragment.prefix, list(fragment.closed), fragment.suffix, fragment.faithful


def _row_to_fragment(row: dict) -> Fragment:
    closed = tuple(Span(**group) for group in row["closed"])
    suffix = row["suffix"] and Span(**row["suffix"])
    return Fragment(Span(**row["prefix"]), closed, suffix, row["faithful"])


def _iter_chunk_ranges(
    text: np.ndarray, pair: TokenizerPair, chunk_bytes: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(origin, start, stop, end)`` byte offsets for each chunk of ``text``.

    ``start`` and ``stop`` delimit the chunk; ``origin`` and ``end`` are the enclosing split points,
    which delimit the context needed to tokenize it. A boundary is skipped if either side has no
    split point within ``chunk_bytes``, since text without whitespace must be tokenized as a whole.
    """
    boundaries = [(0, 0, 0)]
    for boundary in range(chunk_bytes, len(text), chunk_bytes):
        window_start = max(boundary - chunk_bytes - 3, 0)
        splits = (
            pair.cuts(text[window_start : boundary + chunk_bytes + 1]) + window_start
        )
        before = splits[(splits >= boundary - chunk_bytes) & (splits <= boundary)]
        after = splits[splits >= boundary]
        before = [0] * (boundary <= chunk_bytes) + before[-1:].tolist()
        after = after[:1].tolist() + [len(text)] * (boundary + chunk_bytes >= len(text))
        if before and after:
            boundaries.append((before[-1], boundary, after[0]))
    for (origin, start, _), (_, stop, end) in pairwise([*boundaries, (len(text),) * 3]):
        yield origin, start, stop, end


@dataclass(frozen=True)
class Alignment:
    """Aligned token groups: ``whole`` holds single-chunk documents and ``parts`` holds the rest."""

    pair: TokenizerPair
    whole: DataFrame
    parts: DataFrame
    long_documents: DataFrame
    carried: PassthroughColumns
    workspace: Workspace

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        pair: TokenizerPair,
        chunk_bytes: int = CHUNK_BYTES,
        fan_in: int = FAN_IN,
        text: str = "text",
        keep: Sequence[str] | None = None,
    ) -> Alignment:
        """Align each document in full. The result is independent of ``chunk_bytes`` and ``fan_in``.

        Special token strings are treated as plain text. A text has no tokens if it is null, empty
        or invalid UTF-8, or if either tokenization does not reproduce it, as happens with U+2581.
        Duplicate rows are separate documents, and empty input yields no rows. Columns in ``keep``
        (all by default) are passed through, unless an output column of the same name replaces them.
        """
        if chunk_bytes < 1 or fan_in < 2:
            raise ValueError("chunk_bytes must be positive and fan_in at least 2")
        spark = docs.sparkSession
        ship_package(spark)
        workspace = Workspace(spark, "alignment")
        broadcast_pair = spark.sparkContext.broadcast(pair)
        passthrough = PassthroughColumns.of(
            docs, f"{RUN_SCHEMA}, groups_sha256 string, {_SUPPORT_SCHEMA}", keep
        )
        valid_text = F.nullif(F.try_validate_utf8(quoted_col(text)), F.lit(""))
        prefixed_text = (
            F.coalesce(F.concat(F.lit(" "), valid_text), F.lit(""))
            .cast("binary")
            .alias("text")
        )
        is_long = F.coalesce(
            F.octet_length(quoted_col(text)) >= chunk_bytes, F.lit(False)
        )
        short_docs = docs.where(~is_long).select(*passthrough.columns, prefixed_text)
        long_docs = docs.where(is_long).select(*passthrough.columns, prefixed_text)
        long_docs, metrics = workspace.save_measured(
            long_docs.withColumn("document", F.monotonically_increasing_id()),
            longest=F.max(F.octet_length("text")),
        )
        leaves = workspace.save(
            _align_chunks(
                _split_into_chunks(long_docs, broadcast_pair, chunk_bytes),
                broadcast_pair,
            )
        )
        max_chunks = -(-(metrics.get("longest") or 0) // chunk_bytes)
        roots = workspace.save(_tree_reduce_fragments(leaves, max_chunks, fan_in))
        valid_roots = roots.where("faithful")
        valid_leaves = leaves.join(
            valid_roots.hint("shuffle_hash"), "document", "left_semi"
        )
        boundary_runs = _extract_boundary_runs(valid_roots, broadcast_pair)
        parts = (
            valid_leaves.where(F.col("n_groups") > 0)
            .select(*boundary_runs.columns)
            .union(boundary_runs)
        )
        return cls(
            pair,
            _align_whole_documents(short_docs, broadcast_pair),
            parts,
            long_docs.drop("text"),
            passthrough,
            workspace,
        )

    def _with_own_columns(
        self, whole: DataFrame, parts: DataFrame, ddl: str
    ) -> DataFrame:
        """Union short and long documents, keeping passthrough columns under their internal aliases.

        Documents without tokens get zeros and empty values.
        """
        filled_columns = {
            field.name: F.coalesce(
                field.name, F.lit(_DEFAULTS_BY_TYPE[field.dataType.typeName()])
            )
            for field in StructType.fromDDL(ddl)
        }
        long_docs = self.long_documents.join(
            parts.hint("merge"), "document", "left"
        ).withColumns(filled_columns)
        column_names = [*self.carried.names, *filled_columns]
        return whole.select(*column_names).union(long_docs.select(*column_names))

    def runs(self) -> DataFrame:
        """Return the groups as one or more rows per document; sort by ``stop_byte`` for text order.

        ``groups`` has the format ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b`` and ``n_groups`` count its
        A tokens, B tokens and groups.
        """
        ddl = RUN_SCHEMA.removesuffix(", links binary")
        rows = self._with_own_columns(self.whole, self.parts, ddl)
        return PassthroughColumns(self.carried.fields, StructType.fromDDL(ddl)).restore(
            rows
        )

    def summarize(self) -> AlignmentSummary:
        """Materialize one summary row per document and aggregate link counts over the corpus."""
        digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
        whole = self.whole.withColumn("groups_sha256", digest)
        parts = _summarize_runs(self.parts, len(self.pair.links))
        rows = self.workspace.save(
            self._with_own_columns(whole, parts, _SUMMARY_SCHEMA)
        )
        counts = histograms.total(rows, "links", len(self.pair.links))
        return AlignmentSummary(rows, self.pair.links, counts, self.carried)


@dataclass(frozen=True)
class AlignmentSummary:
    """Per-document summaries, plus a fixed-size array of ``counts`` for all possible ``links``."""

    rows: DataFrame
    links: np.ndarray
    counts: np.ndarray
    carried: PassthroughColumns

    def _is_best(self) -> np.ndarray:
        b_ids = self.links & 0xFFFFFFFF
        max_counts = np.zeros(b_ids.max() + 1, np.int64)
        np.maximum.at(max_counts, b_ids, self.counts)
        return self.counts == max_counts[b_ids]

    def token_map(self) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``count`` and ``is_best`` for each observed link.

        ``is_best`` marks the most frequent link for each ``b_id``, including ties.
        """
        columns = [
            self.links >> 32,
            self.links & 0xFFFFFFFF,
            self.counts,
            self._is_best(),
        ]
        table = pa.table(columns, names=["a_id", "b_id", "count", "is_best"])
        return self.rows.sparkSession.createDataFrame(table.filter(self.counts > 0))

    def documents(self) -> DataFrame:
        """Return each document's token, group and link counts and the SHA-256 of its ``groups``.

        ``n_best`` counts its links marked ``is_best``, and ``count_sum`` sums the corpus-wide
        counts of its links. A document without tokens has zero counts and an empty digest.
        """
        weights = [np.ones_like(self.counts), self._is_best(), self.counts]
        weights_by_column = dict(
            zip(StructType.fromDDL(_SUPPORT_SCHEMA).names, weights)
        )
        keep_columns = self.rows.drop("links").columns
        output_ddl = f"n_a long, n_b long, n_groups long, {_SUPPORT_SCHEMA}, groups_sha256 string"
        passthrough = PassthroughColumns(
            self.carried.fields, StructType.fromDDL(output_ddl)
        )
        return passthrough.restore(
            histograms.with_weighted_sums(
                self.rows, "links", weights_by_column, keep_columns
            )
        )


def _align_whole_documents(
    docs: DataFrame, pair: Broadcast[TokenizerPair]
) -> DataFrame:
    """Replace the last column, ``text``, with its aligned run. Whole texts have no open groups."""
    output_schema = StructType(
        [*docs.schema.fields[:-1], *StructType.fromDDL(RUN_SCHEMA).fields]
    )
    arrow_schema = to_arrow_schema(output_schema)
    run_schema = _ddl_to_arrow_schema(RUN_SCHEMA)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, -1, _BATCH_BYTES):
            sizes = pc.binary_length(batch["text"]).to_numpy()
            zeros, row_offset = np.zeros_like(sizes), 0
            aligned = align_ranges(pair.value, batch["text"], zeros, zeros, sizes)
            for runs in _batches(map(itemgetter(1), aligned), run_schema):
                passthrough = batch.slice(row_offset, runs.num_rows).columns[:-1]
                yield from build_arrow_table(
                    arrow_schema, [*passthrough, *runs.columns]
                ).to_batches()
                row_offset += runs.num_rows

    return docs.mapInArrow(align_partition, output_schema)


def _split_into_chunks(
    docs: DataFrame, pair: Broadcast[TokenizerPair], chunk_bytes: int
) -> DataFrame:
    """Split long documents into chunks with surrounding context and repartition across tasks."""
    schema = _ddl_to_arrow_schema(_CHUNK_SCHEMA)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for document, text in zip(batch["document"].to_pylist(), batch["text"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for node, (origin, start, stop, end) in enumerate(
                    _iter_chunk_ranges(data, pair.value, chunk_bytes)
                ):
                    yield document, node, origin, start, stop, data[
                        origin:end
                    ].tobytes()

    texts = docs.select("document", "text")
    chunks = texts.mapInArrow(
        lambda batches: _batches(split_partition(batches), schema), _CHUNK_SCHEMA
    )
    return repartition_across_tasks(chunks, "document", "node")


def _align_chunks(chunks: DataFrame, pair: Broadcast[TokenizerPair]) -> DataFrame:
    ddl = f"{_FRAGMENT_SCHEMA}, {RUN_SCHEMA}"
    schema = _ddl_to_arrow_schema(ddl)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_size(batches, -1, _BATCH_BYTES):
            document, node, *byte_offsets = (
                column.to_numpy() for column in batch.columns[:-1]
            )
            aligned = align_ranges(pair.value, batch["text"], *byte_offsets)
            for *key, (fragment, run) in zip(document, node, aligned):
                yield *key, *_fragment_to_tuple(fragment), *run

    return chunks.mapInArrow(
        lambda batches: _batches(align_partition(batches), schema), ddl
    )


def _tree_reduce_fragments(leaves: DataFrame, max_nodes: int, fan_in: int) -> DataFrame:
    """Reduce to one fragment per document, given at most ``max_nodes`` leaves per document."""
    schema = _ddl_to_arrow_schema(_FRAGMENT_SCHEMA)

    def merge_siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, children in groupby(_rows(batches), itemgetter("document", "parent")):
            yield *key, *_fragment_to_tuple(
                sum(map(_row_to_fragment, children), Fragment())
            )

    level = leaves.select(*schema.names)
    parent = F.call_function("div", F.col("node"), F.lit(fan_in))
    while max_nodes > 1:
        siblings = level.withColumn("parent", parent).repartition("document", "parent")
        sorted_siblings = siblings.sortWithinPartitions("document", "node")
        level = sorted_siblings.mapInArrow(
            lambda batches: _batches(merge_siblings(batches), schema), _FRAGMENT_SCHEMA
        )
        max_nodes = -(-max_nodes // fan_in)
    return level


def _extract_boundary_runs(
    roots: DataFrame, pair: Broadcast[TokenizerPair]
) -> DataFrame:
    """Return one run per group closed by the tree reduce. A root's prefix and suffix are empty."""
    ddl = f"document long, {RUN_SCHEMA}"
    schema = _ddl_to_arrow_schema(ddl)

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _rows(batches):
            yield row["document"], *Run.of_group(Span(**row["group"]), pair.value)

    groups = roots.select("document", F.explode("closed").alias("group"))
    return groups.mapInArrow(lambda batches: _batches(build_runs(batches), schema), ddl)


def _summarize_runs(runs: DataFrame, num_possible_links: int) -> DataFrame:
    """Hash and aggregate each document's runs in order, streaming them to bound memory use."""
    ddl = f"document long, {_SUMMARY_SCHEMA}"
    schema = _ddl_to_arrow_schema(ddl)

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for document, document_runs in groupby(_rows(batches), itemgetter("document")):
            digest = hashlib.sha256()
            totals = np.zeros(3, np.int64)
            link_counts = np.zeros(num_possible_links, np.int64)
            for i, run in enumerate(document_runs):
                digest.update((";" * (i > 0) + run["groups"]).encode())
                totals += run["n_a"], run["n_b"], run["n_groups"]
                bins, counts = histograms.unpack(run["links"])
                link_counts[bins] += counts
            yield document, *totals, digest.hexdigest(), histograms.pack_table(
                link_counts
            )

    sorted_runs = repartition_across_tasks(runs, "document").sortWithinPartitions(
        "document", "stop_byte"
    )
    return sorted_runs.mapInArrow(
        lambda batches: _batches(summarize_partition(batches), schema), ddl
    )
