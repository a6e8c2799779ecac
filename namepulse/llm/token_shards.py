"""Store token ids in seekable zstd files that give a trainer random access to documents.

A store is a directory with ``shards/*.zst`` and two Parquet tables. Within a shard, each document
is one frame of little-endian token ids, and the shard metadata holds the token byte width and the
document ids. ``index`` maps each document to its shard and frame. ``manifest`` lists the shards
and is written last.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namepulse.llm import files, pieces, ragged, seekable
from namepulse.llm.frames import (
    build_arrow_table,
    split_batches_by_size,
    quoted_col,
    get_shuffle_partitions,
)
from namepulse.sources.location import StoragePath
from namepulse.sources.workspace import ship_package

SHARD_BYTES = 256 * 2**20

_INDEX_SCHEMA = "doc_id long, shard string, frame int, n_tokens long"
_MANIFEST_SCHEMA = "shard string, n_docs long, n_tokens long, start long"
_PIECES_PER_CALL = 512
_READ_BYTES = 4 * 2**20


class _Encoder:
    """Batch encoder for the tokenizers library. Deduplicates pieces when the result is identical."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = pieces.load(definition)
        self.by_pieces = pieces.TokenizerCapabilities.of(definition).keeps_bytes
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start, stop in ragged.iter_row_slices(
            ragged.flatten_bytes(texts)[1], 2**17
        ):
            text_batch = texts[start:stop].cast(pa.large_string()).to_pylist()
            results = self.tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            encoded += [np.array(result.ids, np.uint32) for result in results]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        return ids, ragged.lengths_to_offsets(np.fromiter(map(len, encoded), int))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_pieces:
            return self._encode_each(texts)
        text_pieces = pieces.Pieces.of(texts)
        data, offsets = ragged.flatten_bytes(text_pieces.distinct)
        # Encode pieces that meet at a valid split point as one text, then use the token byte
        # lengths to split the result per piece.
        joins_previous = pieces.is_cut(data, offsets[:-1])
        joins_previous[::_PIECES_PER_CALL] = False
        ids, _ = self._encode_each(
            ragged.binary_rows(data, offsets[np.append(~joins_previous, True)])
        )
        token_byte_offsets = ragged.lengths_to_offsets(self.token_bytes[ids])
        if token_byte_offsets[-1] != len(data):
            return self._encode_each(texts)
        return text_pieces.expand(ids, np.searchsorted(token_byte_offsets, offsets))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _write_shards(
    documents: Iterator[tuple[int | None, np.ndarray]],
    shard_dir: str,
    shard_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write one task's documents to shards, yielding index rows after each shard is closed."""
    for shard_index, (first_doc_id, first_token_ids) in enumerate(documents):
        shard_name = files.task_attempt_file_name(shard_index, "zst")
        writer = seekable.Writer(files.create(f"{shard_dir}/{shard_name}"), level)
        doc_ids, lengths = [], []
        for doc_id, token_ids in chain([(first_doc_id, first_token_ids)], documents):
            writer.add(token_ids)
            doc_ids.append(doc_id)
            lengths.append(len(token_ids))
            if writer.size >= shard_bytes:
                break
        writer.close(
            json.dumps({"width": first_token_ids.itemsize, "doc_ids": doc_ids}).encode()
        )
        frames = np.arange(len(doc_ids), dtype=np.int32)
        columns = [
            pa.array(doc_ids, pa.int64()),
            [shard_name] * len(doc_ids),
            frames,
            lengths,
        ]
        yield pa.record_batch(columns, names=["doc_id", "shard", "frame", "n_tokens"])


class TokenStore:
    """Tokenized documents stored under ``path``, sorted by document id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet((self.root / name).path)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_id: int,
        doc_id_col: str = "doc_id",
        text_col: str = "text",
        shard_bytes: int = SHARD_BYTES,
        level: int = 1,
    ) -> TokenStore:
        """Tokenize all texts into a new store, appending ``eos_id`` but no other special tokens.

        A null or empty text is stored as just ``eos_id``. Rows with duplicate ids are all stored,
        ordered by a hash of their text, and null ids sort last. An empty DataFrame produces an
        empty store. Columns other than ``doc_id_col`` and ``text_col`` are ignored. An existing
        store is never overwritten.
        """
        store = cls(docs.sparkSession, path)
        ship_package(store.spark)
        shard_dir = (store.root / "shards").make_folder().qualified()
        definition_bc = store.spark.sparkContext.broadcast(
            pieces.read_tokenizer_definition(tokenizer_path)
        )

        def encode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in split_batches_by_size(batches, limit=pieces.BATCH_BYTES):
                encoder = _get_encoder(definition_bc.value)
                fits_uint16 = max(len(encoder.token_bytes) - 1, eos_id) < 2**16
                ids, offsets = encoder.encode(batch["text"])
                ids = np.insert(
                    ids.astype("<u2" if fits_uint16 else "<u4"), offsets[1:], eos_id
                )
                doc_ends = offsets[1:-1] + np.arange(1, batch.num_rows)
                yield from zip(batch["doc_id"].to_pylist(), np.split(ids, doc_ends))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_shards(
                encode_documents(batches), shard_dir, shard_bytes, level
            )

        input_df = docs.select(
            quoted_col(doc_id_col).cast("long").alias("doc_id"),
            pieces.to_valid_utf8_bytes(text_col).alias("text"),
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            (store.root / "index").path
        )
        # There is only one row per shard, so an unpartitioned window is cheap.
        cumulative_window = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        (
            store._table("index", _INDEX_SCHEMA)
            .groupBy("shard")
            .agg(F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .withColumn(
                "start", F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
            )
            .write.parquet((store.root / "manifest").path)
        )
        return store

    def read(self, doc_ids: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` (token offset in the store), ``n_tokens`` and ``ids``.

        If the single-column DataFrame ``doc_ids`` is given, only those documents are decompressed;
        unknown ids are ignored. With ``packed``, ``ids`` is a binary column of little-endian 32-bit
        integers. A corrupt frame raises ``CorruptFileError``.
        """
        ship_package(self.spark)
        shards_df = self._table("manifest", _MANIFEST_SCHEMA).select("shard", "start")
        if doc_ids is None:
            tasks_df = shards_df.withColumn("frames", F.lit(None).cast("array<int>"))
        else:
            requested_df = self._table("index", _INDEX_SCHEMA).join(
                doc_ids.toDF("doc_id"), "doc_id", "semi"
            )
            frames_df = requested_df.groupBy("shard").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            )
            tasks_df = shards_df.join(frames_df, "shard")
        ids_type = "binary" if packed else "array<int>"
        ddl = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        shard_dir = (self.root / "shards").qualified()
        build_ids_column = ragged.binary_rows if packed else ragged.list_rows

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task in chain.from_iterable(batch.to_pylist() for batch in batches):
                with files.open_seekable(f"{shard_dir}/{task['shard']}") as file:
                    for batch_doc_ids, doc_starts, ids, offsets in _read_shard(
                        file, task["frames"]
                    ):
                        columns = [
                            batch_doc_ids,
                            task["start"] + doc_starts,
                            np.diff(offsets),
                        ]
                        yield from build_arrow_table(
                            schema, [*columns, build_ids_column(ids, offsets)]
                        ).to_batches()

        return tasks_df.repartition(get_shuffle_partitions(self.spark)).mapInArrow(
            read_shards, ddl
        )


def _read_shard(file: pa.NativeFile, frames: list[int] | None) -> Iterator[tuple]:
    """Read ``frames`` (sorted ascending) in batches, or all frames if it is None.

    Each batch holds document ids, their token offsets in the shard, token ids and row offsets.
    """
    reader = seekable.Reader(file)
    metadata = json.loads(reader.note)
    lengths = reader.sizes // metadata["width"]
    doc_starts = ragged.lengths_to_offsets(lengths)
    frames = np.arange(len(lengths)) if frames is None else np.array(frames)
    for start, stop in ragged.iter_row_slices(
        ragged.lengths_to_offsets(reader.sizes[frames]), _READ_BYTES
    ):
        batch_frames = frames[start:stop]
        contiguous_runs = np.split(
            batch_frames, np.flatnonzero(np.diff(batch_frames) > 1) + 1
        )
        contents = chain.from_iterable(
            reader.frames(run[0], run[-1] + 1) for run in contiguous_runs
        )
        ids = np.frombuffer(b"".join(contents), f"<u{metadata['width']}").astype("<i4")
        doc_ids = [metadata["doc_ids"][frame] for frame in batch_frames]
        yield doc_ids, doc_starts[batch_frames], ids, ragged.lengths_to_offsets(
            lengths[batch_frames]
        )
