"""Byte-pair encoding (BPE) and decoding, using an inverted index of symbol pairs.

Instead of merging word by word, each task indexes the positions of every symbol pair across the
distinct words in its texts. It then processes merge ranks in ascending order, merging all
occurrences of a rank at once and indexing the newly created pairs by their own ranks.

Normalization and pre-tokenization are delegated to the tokenizers library, so results match it for
all of Unicode. Merging and decoding are implemented here.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from namepulse.llm import pieces, ragged
from namepulse.llm.frames import quoted_col, with_arrow_columns

_NULL_ID = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# A plain piece is a single run of letters with these optional leading and trailing characters.
# Letters below the code point limit (Latin, Greek and Cyrillic) never combine with one another.
_LEAD, _TAIL = " \n", ".,;:!?"
_PLAIN_CODE_POINT_LIMIT = 0x530

# Larger batches contain more duplicate words, but the index needs many times their size in memory.
_BATCH_BYTES = 8 * 2**20
_PORTION_BYTES = 2**20
_DECODED_AT_ONCE = 2**18


class MergeTable:
    """BPE merge rules in rank order: symbols ``left`` and ``right`` merge into ``product``."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, product: np.ndarray
    ) -> None:
        self.left = left
        self.right = right
        self.product = product
        ranks = np.arange(len(left))
        pairs = left.astype(np.int64) << 32 | right
        # For duplicate pairs, the last rank takes precedence.
        order = np.lexsort((-ranks, pairs))
        self._pairs = np.append(pairs[order], 2**63 - 1)
        self._ranks = np.append(order, _NULL_ID)
        first_use_rank = np.full(
            np.max([left, right, product], initial=0) + 1, len(left)
        )
        np.minimum.at(first_use_rank, left, ranks)
        np.minimum.at(first_use_rank, right, ranks)
        # If a merge's product is an input to a lower-ranked merge, that merge must preempt it.
        self.yields = first_use_rank[product] < ranks

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NULL_ID)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word, by rank then left to right. Return new symbols and offsets."""
        index = _PairIndex(self, symbols, offsets)
        while index.active:
            index.merge_lowest()
        keep_mask = index.symbols[:-1] != _NULL_ID
        return index.symbols[:-1][keep_mask], ragged.lengths_to_offsets(
            ragged.row_sums(keep_mask, offsets)
        )


class _PairIndex:
    """Words as doubly linked lists of symbols, with an index from rank to pair start positions.

    Positions invalidated by a merge stay in the index and are skipped when their rank is processed.
    A pointer of -1 refers to a trailing sentinel symbol that belongs to no word.
    """

    def __init__(
        self, merges: MergeTable, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.merges, self.offsets = merges, offsets
        self.symbols = np.append(symbols, _NULL_ID).astype(np.int32)
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.after = positions + 1
        self.before = positions - 1
        self.after[offsets - 1] = self.before[offsets] = _NULL_ID
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._file(positions[:-1])

    def _file(self, positions: np.ndarray) -> None:
        ranks = self.merges.rank_of(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        order = np.flatnonzero(ranks != _NULL_ID)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        starts = ragged.run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active, rank)
            self.occurrences[rank].append(positions[start:stop])

    def merge_lowest(self) -> None:
        rank = heapq.heappop(self.active)
        merges = self.merges
        positions = np.concatenate(self.occurrences.pop(rank))
        left = merges.left[rank]
        right = merges.right[rank]
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.after[positions]] == right)
        ]
        if not len(positions):
            return
        positions = np.sort(positions)
        positions, deferred = positions[ragged.run_starts(positions)], positions[:0]
        if merges.yields[rank]:
            leftmost = ragged.run_starts(
                np.searchsorted(self.offsets, positions, "right")
            )
            positions, deferred = positions[leftmost], np.delete(positions, leftmost)
        elif left == right:
            # Pairs overlap in a run of identical symbols, so merge only every other one.
            run_starts = np.flatnonzero(
                np.append(True, self.after[positions[:-1]] != positions[1:])
            )
            positions = positions[
                ragged.concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2
                == 0
            ]
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions], self.symbols[right_positions] = (
            merges.product[rank],
            _NULL_ID,
        )
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._file(np.concatenate([self.before[positions], positions, deferred]))


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the byte-level alphabet to bytes.

    Printable Latin-1 characters map to themselves; other bytes use code points from U+0100 up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=0x100)
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = ragged.flatten_bytes(texts)[0].tobytes().decode()
    offsets = ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def _concat_parts(*parts: pa.Array | str) -> pa.Array:
    args = (
        pa.scalar(x, pa.large_string()) if isinstance(x, str) else x
        for x in (*parts, "")
    )
    return pc.binary_join_element_wise(*args)


class _Codec:
    """Batch encoder and decoder built from a tokenizer definition."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocabulary = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in added_tokens}
        self.ids = vocabulary | self.added
        self.to_bytes = config["decoder"] is not None
        self.can_cut = pieces.TokenizerCapabilities.of(definition).can_cut
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self.merges = MergeTable(
            *np.array(merge_rules, np.int32).reshape(-1, 3).T.copy()
        )
        # Code point to symbol lookup: row 0 applies within a word, row 1 at the end of a word.
        self.symbol_of = np.full((2, 0x110000), _NULL_ID, np.int32)
        for token, token_id in vocabulary.items():
            if len(token) == 1:
                self.symbol_of[0, ord(token)] = token_id
            if len(token) == 1 + len(self.suffix) and token.endswith(self.suffix):
                self.symbol_of[1, ord(token[0])] = token_id
        minimal_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _split(self, text: str) -> list[str]:
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        if self.splitter is None:
            return [text]
        return [word for word, _ in self.splitter.pre_tokenize_str(text)]

    @cached_property
    def _letters(self) -> list[str | None]:
        """The pre-tokenized form of each letter that does not split a word, indexed by code point.

        All entries are None if pieces cannot be tokenized independently, or if a plain piece could
        contain an added token.
        """
        letters = [
            chr(code_point)
            for code_point in range(_PLAIN_CODE_POINT_LIMIT)
            if chr(code_point).isalpha()
        ]
        plain_chars = {*letters, *_LEAD, *_TAIL}
        letter_forms = [None] * _PLAIN_CODE_POINT_LIMIT
        if self.can_cut and not any(
            plain_chars.issuperset(token) for token in self.added
        ):
            for letter in letters:
                word, *rest = self._split(f"a{letter}a")
                letter_forms[ord(letter)] = None if rest else word[1:-1]
        return letter_forms

    def _split_each(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokenize texts into words, per-text offsets and per-word added token ids (or -1)."""
        words, counts, added_by_index = [], [], {}
        for text in texts.to_pylist():
            start = len(words)
            for i, part in enumerate(self.added_pattern.split(text)):
                if i % 2:
                    added_by_index[len(words)] = self.added[part]
                    words.append("")
                elif part:
                    words += self._split(part)
            counts.append(len(words) - start)
        added_ids = np.full(len(words), _NULL_ID)
        added_ids[list(added_by_index)] = list(added_by_index.values())
        return (
            pa.array(words, pa.large_string()),
            ragged.lengths_to_offsets(counts),
            added_ids,
        )

    def _words(
        self, distinct_pieces: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokenize like ``_split_each``, with a fast path for plain pieces (the common case).

        A plain piece splits the same way when its letters are replaced by the placeholder "a". The
        library processes each distinct template once, and the letters are then substituted back
        into the word that ends in "a".
        """
        texts = distinct_pieces.cast(pa.large_string())
        letters = "".join(
            chr(code_point) for code_point, form in enumerate(self._letters) if form
        )
        if not letters:
            return self._split_each(texts)
        pattern = rf"^(?P<lead>[{_LEAD}]*)(?P<run>[{letters}]+)(?P<tail>[{_TAIL}]*)\z"
        lead, run, tail = pc.extract_regex(texts, pattern).flatten()
        templates = pc.coalesce(
            _concat_parts(lead, "a", tail), texts
        ).dictionary_encode()
        words, offsets, added_ids = self._split_each(templates.dictionary)
        codes = templates.indices.to_numpy()
        counts = np.diff(offsets)[codes]
        word_indices = ragged.concat_ranges(offsets[codes], counts)
        words = words.take(word_indices)
        code_points, run_offsets = _to_code_points(run.drop_null())
        data, letter_offsets = ragged.flatten_bytes(
            pa.array(self._letters, pa.large_binary()).take(code_points)
        )
        normalized_runs = ragged.binary_rows(data, letter_offsets[run_offsets]).cast(
            pa.large_string()
        )
        has_placeholder = pc.and_(
            pc.ends_with(words, "a"), run.is_valid().take(ragged.owners(counts))
        )
        replacements = _concat_parts(
            pc.utf8_slice_codeunits(words.filter(has_placeholder), 0, -1),
            normalized_runs,
        )
        words = pc.replace_with_mask(words, has_placeholder, replacements)
        return words, ragged.lengths_to_offsets(counts), added_ids[word_indices]

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each word's characters to symbols, dropping out-of-vocabulary characters."""
        code_points, offsets = _to_code_points(words)
        symbols = self.symbol_of[0][code_points]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self.symbol_of[1][code_points[last_indices]]
        in_vocab = symbols != _NULL_ID
        return symbols[in_vocab], ragged.lengths_to_offsets(
            ragged.row_sums(in_vocab, offsets)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids in batches, splitting long texts at piece boundaries."""
        data, offsets = ragged.flatten_bytes(texts)
        chunk_ranges = (
            ragged.iter_byte_ranges(data, _PORTION_BYTES, pieces.is_cut)
            if self.can_cut
            else ()
        )
        boundaries = np.union1d(offsets, [0, *(start for start, _ in chunk_ranges)])
        chunks = ragged.binary_rows(data, boundaries)
        ids = [np.zeros(0, np.int32)]
        id_offsets = np.zeros(len(boundaries), np.int64)
        for batch_start, batch_stop in ragged.iter_row_slices(
            boundaries, _BATCH_BYTES + _PORTION_BYTES
        ):
            batch_ids, batch_offsets = self._encode_batch(
                chunks[batch_start:batch_stop]
            )
            id_offsets[batch_start : batch_stop + 1] = (
                id_offsets[batch_start] + batch_offsets
            )
            ids.append(batch_ids)
        return ragged.list_rows(
            np.concatenate(ids), id_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_pieces = pieces.Pieces.of(texts, self.can_cut)
        words, word_offsets, added_ids = self._words(text_pieces.distinct)
        words = words.dictionary_encode()
        ids, offsets = self.merges.apply(*self._symbols(words.dictionary))
        # Append a single-id entry after the distinct words for each added token occurrence.
        codes = words.indices.to_numpy().copy()
        added_indices = np.flatnonzero(added_ids != _NULL_ID)
        codes[added_indices] = len(words.dictionary) + np.arange(len(added_indices))
        ids = np.append(ids, added_ids[added_indices]).astype(np.int32)
        offsets = np.append(offsets, offsets[-1] + 1 + np.arange(len(added_indices)))
        words_by_piece = pieces.Pieces(words.dictionary, pa.array(codes), word_offsets)
        return text_pieces.expand(*words_by_piece.expand(ids, offsets))

    @cached_property
    def _spellings(self) -> pa.Array:
        """The decoded bytes of each token id, with a trailing empty entry for unknown ids."""
        token_bytes = [b""] * (max(self.ids.values()) + 2)
        char_to_byte = _build_char_to_byte_map()
        for token, token_id in self.ids.items():
            if not self.to_bytes:
                token_bytes[token_id] = f" {token}".encode()
            elif all(ord(character) in char_to_byte for character in token):
                token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
            else:
                token_bytes[token_id] = token.encode()
        return pa.array(token_bytes, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        unknown_id = len(self._spellings) - 1
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        decoded = bytearray()
        byte_offsets = np.zeros(len(offsets), np.int64)
        for start in range(0, len(ids), _DECODED_AT_ONCE):
            batch_ids = (
                ids[start : start + _DECODED_AT_ONCE].fill_null(_NULL_ID).to_numpy()
            )
            tokens = self._spellings.take(
                np.where(
                    (batch_ids < 0) | (batch_ids > unknown_id), unknown_id, batch_ids
                )
            )
            data, token_offsets = ragged.flatten_bytes(tokens)
            row_ends = slice(
                *np.searchsorted(offsets, [start, start + len(batch_ids)], "right")
            )
            byte_offsets[row_ends] = (
                len(decoded) + token_offsets[offsets[row_ends] - start]
            )
            decoded += data.data
        texts = ragged.binary_rows(np.frombuffer(decoded, np.uint8), byte_offsets)
        return texts if self.to_bytes else pc.binary_slice(texts, 1, 2**31 - 1)


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    return _Codec(definition)


class BpeTokenizer:
    """DataFrame tokenizer that matches the tokenizers library for the BPE file at ``path``.

    It does not add special tokens, truncate or pad. Added tokens that appear in a text are encoded
    to their ids. If the file defines no decoder, decoding joins the tokens with spaces.
    Unsupported settings raise ``ValueError`` on construction.

    Rows are processed independently: a null text or list is treated as empty, duplicate rows are
    preserved, and empty input yields no rows. Very long texts are encoded in chunks, split at
    whitespace that no token spans; text with no such split point is merged as a whole. Each method
    appends its output to the columns in ``keep`` (all by default), replacing any of the same name.
    """

    def __init__(self, path: str) -> None:
        self.definition = pieces.read_tokenizer_definition(path)
        config = json.loads(self.definition)
        model = config["model"]
        decoder = config["decoder"]
        unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
        if model["type"] != "BPE":
            unsupported.append(f"model {model['type']}")
        if decoder and decoder["type"] != "ByteLevel":
            unsupported.append(f"decoder {decoder['type']}")
        for token in config["added_tokens"]:
            if (
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or token["normalized"]
            ):
                unsupported.append(f"the options of {token['content']}")
        if unsupported:
            raise ValueError(f"not supported: {', '.join(unsupported)}")

    def _run(self, rows: DataFrame, source, added: str, compute, keep) -> DataFrame:
        broadcast_definition = rows.sparkSession.sparkContext.broadcast(self.definition)
        return with_arrow_columns(
            rows,
            [source],
            added,
            lambda values: compute(_get_codec(broadcast_definition.value), values),
            keep,
            _BATCH_BYTES,
        )

    def encode(
        self, docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add an ``ids`` column with the token ids of each text."""
        source = pieces.to_valid_utf8_bytes(text)
        return self._run(
            docs, source, "ids array<int>", lambda codec, x: [codec.encode(x)], keep
        )

    def decode(
        self, rows: DataFrame, ids: str = "ids", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a ``decoded`` text column. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        source = quoted_col(ids).cast("array<int>")
        return _cast_decoded_to_string(
            self._run(
                rows, source, "decoded binary", lambda codec, x: [codec.decode(x)], keep
            )
        )

    def round_trip(
        self, docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Run ``encode`` and then ``decode`` in a single pass."""

        def encode_and_decode(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        output_ddl = "ids array<int>, decoded binary"
        return _cast_decoded_to_string(
            self._run(
                docs,
                pieces.to_valid_utf8_bytes(text),
                output_ddl,
                encode_and_decode,
                keep,
            )
        )


def _cast_decoded_to_string(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
