"""Two tokenizers whose tokens map to bytes: a byte-level BPE (A) and a SentencePiece model (B)."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from namepulse.llm import ragged
from namepulse.llm.pieces import (
    Pieces,
    TokenizerCapabilities,
    read_tokenizer_definition,
)

_SPACE_MARK = "▁"
_ASCII_WHITESPACE = b" \t\n\v\f\r"
# UTF-8 encodings (two or three bytes) of the non-ASCII whitespace of either tokenizer.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(char.encode())
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == _SPACE_MARK
]
# A byte-level vocabulary maps these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# B prepends a space to its input. With this prefix, a piece is encoded as it would be mid-text.
_DUMMY_PREFIX = "."
_PIECES_PER_CALL = 8192
# A has a high per-text overhead, whereas B slows down on longer texts.
_PIECES_PER_TEXT = (128, 8)


class TokenizerPair:
    """Loads both tokenizer files up front, so it can be broadcast to executors that lack them.

    ``spellings`` holds each tokenizer's token bytes, indexed by token id. ``links`` is the sorted
    array of id pairs that can end at the same byte offset, each packed as ``a_id << 32 | b_id``.
    One token of such a pair is a suffix of the other, so the number of pairs is roughly the total
    byte size of the two vocabularies, regardless of the corpus.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str) -> None:
        self._definition = read_tokenizer_definition(byte_level_path)
        self._model = Path(sentencepiece_path).read_bytes()
        if not TokenizerCapabilities.of(self._definition).keeps_bytes:
            raise ValueError(
                f"{byte_level_path} is not a plain byte-level BPE tokenizer"
            )
        vocab_a = _byte_level_token_bytes(Tokenizer.from_str(self._definition))
        vocab_b = _sentencepiece_token_bytes(
            SentencePieceProcessor(model_proto=self._model)
        )
        self.spellings = tuple(
            pa.array(vocab, pa.large_binary()) for vocab in (vocab_a, vocab_b)
        )
        self.lengths = tuple(
            np.fromiter(map(len, vocab), np.int32) for vocab in (vocab_a, vocab_b)
        )
        pairs = chain(
            _find_suffix_matches(vocab_a, vocab_b),
            ((a_id, b_id) for b_id, a_id in _find_suffix_matches(vocab_b, vocab_a)),
        )
        self.links = np.unique(
            np.fromiter((a_id << 32 | b_id for a_id, b_id in pairs), np.int64)
        )
        # A always ends a token where whitespace follows non-whitespace. B may not, e.g. in ";\r".
        mid_token_bytes = {
            byte
            for piece in vocab_b
            for prev_byte, byte in zip(piece, piece[1:])
            if prev_byte > 0x20
        }
        self._starts_token = np.isin(
            np.arange(256), list({*_ASCII_WHITESPACE} - mid_token_bytes)
        )
        if not self._starts_token[ord(" ")]:
            raise ValueError(f"{sentencepiece_path} has pieces that span several words")

    def link_numbers(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.links, a_ids.astype(np.int64) << 32 | b_ids)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return offsets in UTF-8 ``data`` where both tokenizers split, regardless of context."""
        candidates = (
            np.flatnonzero(self._starts_token[data[1:]] & (data[:-1] > 0x20)) + 1
        )
        after_multibyte = np.flatnonzero(data[candidates - 1] >= 0x80)
        prev_bytes = [
            data[np.maximum(candidates[after_multibyte] - lag, 0)].astype(np.int32)
            for lag in (1, 2, 3)
        ]
        last_two_bytes = prev_bytes[1] << 8 | prev_bytes[0]
        is_whitespace = np.isin(last_two_bytes, _MULTIBYTE_WHITESPACE) | np.isin(
            prev_bytes[2] << 16 | last_two_bytes, _MULTIBYTE_WHITESPACE
        )
        return np.delete(candidates, after_multibyte[is_whitespace])

    def pieces(self, texts: pa.Array) -> Pieces:
        """Split texts into pieces. Each must start with a space or at a longer text's split point."""
        data, offsets = ragged.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self.cuts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = ragged.binary_rows(data, boundaries).dictionary_encode()
        return Pieces(
            encoded.dictionary, encoded.indices, np.searchsorted(boundaries, offsets)
        )

    @cached_property
    def _encoders(self) -> tuple[Callable, Callable]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer_a = Tokenizer.from_str(self._definition)
        tokenizer_b = SentencePieceProcessor(model_proto=self._model)
        tokenizer_a.no_truncation()
        tokenizer_a.no_padding()
        tokenizer_a.encode_special_tokens = True
        prefix_length = len(tokenizer_b.encode(_DUMMY_PREFIX))

        def encode_a(pieces: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer_a.encode_batch_fast(
                    pieces, add_special_tokens=False
                )
            ]

        def encode_b(pieces: list[str]) -> list[list[int]]:
            return [
                ids[prefix_length:]
                for ids in tokenizer_b.encode(
                    [_DUMMY_PREFIX + p for p in pieces], num_threads=1
                )
            ]

        return encode_a, encode_b

    def encode(self, pieces: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Encode each piece with both tokenizers.

        Return each tokenizer's ids as packed 32-bit integers, and a mask of the pieces that
        round-trip losslessly through both.
        """
        chunks_by_tokenizer = ([], [])
        is_lossless = np.ones(len(pieces), bool)
        for start in range(0, max(len(pieces), 1), _PIECES_PER_CALL):
            batch_slice = slice(start, start + _PIECES_PER_CALL)
            for tokenizer_index, chunks in enumerate(chunks_by_tokenizer):
                ids, round_trips = self._encode_some(
                    tokenizer_index, pieces[batch_slice]
                )
                chunks.append(ids)
                is_lossless[batch_slice] &= round_trips
        return list(map(pa.concat_arrays, chunks_by_tokenizer)), is_lossless

    def _encode_some(
        self, tokenizer_index: int, pieces: pa.Array
    ) -> tuple[pa.Array, np.ndarray | bool]:
        """Encode a batch of pieces with one tokenizer, and report which ones round-trip.

        Pieces that meet at a split point are encoded as one text, and the result is split per piece
        using the token byte lengths. If any piece fails to round-trip, all are re-encoded
        individually to identify it.
        """

        def encode_and_decode(texts: pa.Array) -> tuple[np.ndarray, ...]:
            id_lists = self._encoders[tokenizer_index](
                texts.cast(pa.large_string()).to_pylist()
            )
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            id_offsets = ragged.lengths_to_offsets(
                np.fromiter(map(len, id_lists), np.int64)
            )
            return (
                ids,
                id_offsets,
                *ragged.flatten_bytes(self.spellings[tokenizer_index].take(ids)),
            )

        data, offsets = ragged.flatten_bytes(pieces)
        is_text_boundary = ~np.isin(offsets, self.cuts(data), kind="table")
        is_text_boundary[:: _PIECES_PER_TEXT[tokenizer_index]] = True
        ids, _, decoded, token_byte_offsets = encode_and_decode(
            ragged.binary_rows(data, offsets[is_text_boundary])
        )
        if np.array_equal(decoded, data):
            return (
                ragged.binary_rows(ids, np.searchsorted(token_byte_offsets, offsets)),
                True,
            )
        ids, id_offsets, decoded, token_byte_offsets = encode_and_decode(pieces)
        round_trips = pc.equal(
            ragged.binary_rows(decoded, token_byte_offsets[id_offsets]), pieces
        )
        return ragged.binary_rows(ids, id_offsets), round_trips.to_numpy(
            zero_copy_only=False
        )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    token_bytes = [b""] * tokenizer.get_vocab_size()
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        token_bytes[token_id] = bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    return token_bytes


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Return each token's bytes, indexed by id. Control and unknown tokens map to empty bytes."""

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        if model.is_control(token_id) or model.is_unknown(token_id):
            return b""
        return piece.replace(_SPACE_MARK, " ").encode()

    return list(map(decode_token, range(model.get_piece_size())))


def _find_suffix_matches(
    tokens: list[bytes], suffixes: list[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield ``(token_id, suffix_id)`` for every token that ends with an entry of ``suffixes``."""
    ids_by_suffix = defaultdict(list)
    for suffix_id, suffix in enumerate(suffixes):
        ids_by_suffix[suffix].append(suffix_id)
    for token_id, token in enumerate(tokens):
        for start in range(len(token)):
            for suffix_id in ids_by_suffix.get(token[start:], ()):
                yield token_id, suffix_id
