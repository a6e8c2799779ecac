"""Language-agnostic, document-level text features.

Short texts are processed in batches. Long texts are processed in chunks, which are deduplicated
individually before being compared with each other. Both paths produce identical features.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namepulse.llm import ragged

_PORTION_BYTES = 2**20
_TRIGRAMS_AT_ONCE = 2**18

_BYTE_CLASSES = {
    "space": b" \t\n\v\f\r",
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".?",
    "comma": b",;:",
    "exclamation": b"!",
    "symbol": b"#*$%&|<>=+^~{}[]\\/_@",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_TO_CLASS = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _number

FEATURE_NAMES = (
    "log_words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "duplicate_line_share",
    *(f"{name}_share" for name in _BYTE_CLASSES),
)


def _factorize(items: pa.Array) -> np.ndarray:
    """Encode items as integer codes, with one code per distinct value."""
    return items.dictionary_encode().indices.to_numpy().astype(np.int64)


def _repetition_stats(
    rows: np.ndarray, codes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct item count and the frequency of its most common item."""
    keys = np.sort(rows << 32 | codes)
    group_starts = ragged.run_starts(keys)
    row_idx = keys[group_starts] >> 32
    max_counts = np.zeros(count, np.int64)
    np.maximum.at(max_counts, row_idx, np.diff(group_starts, append=len(keys)))
    return np.bincount(row_idx, minlength=count), max_counts


class _Words(NamedTuple):
    """A tokenized batch of texts: the words, each text's word offset, and each byte's class."""

    items: pa.Array
    offsets: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> _Words:
        classes = _BYTE_TO_CLASS[data]
        non_space = classes != 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = non_space[1:] != non_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = non_space[boundaries[:-1]]
        items = ragged.binary_rows(data, boundaries).filter(is_word)
        return cls(items, np.searchsorted(boundaries[:-1][is_word], offsets), classes)

    def sizes(self) -> np.ndarray:
        """Return the total word count and short word count of each text."""
        is_short = pc.binary_length(self.items).to_numpy() <= 3
        return np.column_stack(
            [np.diff(self.offsets), ragged.row_sums(is_short, self.offsets)]
        )


def _split_nonempty_lines(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty lines and the index of the text each belongs to."""
    line_lists = pc.split_pattern(ragged.binary_rows(data, offsets), "\n")
    lines = line_lists.flatten()
    rows = ragged.owners(line_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(lines).to_numpy() > 0
    return (
        (lines, rows) if non_empty.all() else (lines.filter(non_empty), rows[non_empty])
    )


def _trigram_codes(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    bigrams = _factorize(pa.array(first.astype(np.int64) << 32 | second))
    return _factorize(pa.array(bigrams << 32 | third))


def _batch_counts(texts: pa.Array) -> np.ndarray:
    """Compute the raw counts for each text, in the column order that ``features`` expects."""
    num_texts, (data, offsets) = len(texts), ragged.flatten_bytes(texts)
    words = _Words.of(data, offsets)
    rows = ragged.owners(np.diff(words.offsets))
    codes = _factorize(words.items)
    within_text = rows[:-2] == rows[2:]
    trigrams = _trigram_codes(codes[:-2], codes[1:-1], codes[2:])
    lines, line_rows = _split_nonempty_lines(data, offsets)
    # Most bytes are lowercase letters or whitespace; only the rest need counting individually.
    positions = np.flatnonzero(
        (words.classes != 0) & (words.classes < len(_BYTE_CLASSES))
    )
    bin_offsets = ragged.owners(np.diff(np.searchsorted(positions, offsets))) * len(
        _BYTE_CLASSES
    )
    class_counts = np.bincount(
        bin_offsets + words.classes[positions], minlength=num_texts * len(_BYTE_CLASSES)
    )
    class_counts = class_counts.reshape(num_texts, len(_BYTE_CLASSES))
    class_counts[:, 0] = np.diff(
        offsets - ragged.flatten_bytes(words.items)[1][words.offsets]
    )
    return np.column_stack(
        [
            words.sizes(),
            *_repetition_stats(rows, codes, num_texts),
            _repetition_stats(rows[2:][within_text], trigrams[within_text], num_texts)[
                0
            ],
            np.bincount(line_rows, minlength=num_texts),
            _repetition_stats(line_rows, _factorize(lines), num_texts)[0],
            class_counts,
        ]
    )


def _factorize_chunks(chunks: Iterable[pa.Array]) -> np.ndarray:
    """Like ``_factorize``, but over the concatenation of all chunks. The codes are dense."""
    encoded = [items.dictionary_encode() for items in chunks]
    dictionary_values = pa.concat_arrays([chunk.dictionary for chunk in encoded])
    ranks = (
        pc.rank(dictionary_values, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    )
    offsets = ragged.lengths_to_offsets([len(chunk.dictionary) for chunk in encoded])
    return np.concatenate(
        [
            ranks[offset + chunk.indices.to_numpy()]
            for offset, chunk in zip(offsets, encoded)
        ]
    )


def _count_distinct_trigrams(codes: np.ndarray) -> int:
    """Deduplicate trigrams per chunk, hash-partition them, and sum the partitions' distinct counts."""

    def deduplicate(positions: np.ndarray) -> np.ndarray:
        trigrams = _trigram_codes(*(codes[positions + shift] for shift in range(3)))
        distinct_positions = np.empty(trigrams.max(initial=-1) + 1, np.int32)
        distinct_positions[trigrams] = positions
        return distinct_positions

    chunk_starts = range(0, len(codes) - 2, _TRIGRAMS_AT_ONCE)
    partitions: list[list[np.ndarray]] = [[] for _ in chunk_starts]
    for start in chunk_starts:
        positions = deduplicate(
            np.arange(start, min(start + _TRIGRAMS_AT_ONCE, len(codes) - 2))
        )
        hashes = np.zeros(len(positions), np.uint64)
        for shift in range(3):
            hashes = ragged.mix64(hashes + codes[positions + shift].astype(np.uint64))
        partition_ids = (hashes % np.uint64(len(partitions))).astype(np.int32)
        order = np.argsort(partition_ids)
        boundaries = np.searchsorted(
            partition_ids[order], np.arange(1, len(partitions))
        )
        for partition, partition_positions in zip(
            partitions, np.split(positions[order], boundaries)
        ):
            partition.append(partition_positions)
    return sum(len(deduplicate(np.concatenate(partition))) for partition in partitions)


def _long_text_counts(data: np.ndarray) -> list[int]:
    """Compute ``_batch_counts`` for one long text, in chunks split at word or line boundaries."""
    word_totals = np.zeros(2, np.int64)
    class_counts = np.zeros(len(_BYTE_CLASSES) + 1, np.int64)

    def tokenize_and_count(start: int, stop: int) -> pa.Array:
        words = _Words.of(data[start:stop], np.array([0, stop - start]))
        word_totals[:] += words.sizes()[0]
        np.add.at(class_counts, words.classes, 1)
        return words.items

    line_chunks = ragged.iter_byte_ranges(
        data, _PORTION_BYTES, lambda text, pos: text[pos] == ord("\n")
    )
    line_codes = _factorize_chunks(
        _split_nonempty_lines(data, np.array(bounds))[0] for bounds in line_chunks
    )
    word_codes = _factorize_chunks(
        tokenize_and_count(*bounds)
        for bounds in ragged.iter_byte_ranges(data, _PORTION_BYTES)
    )
    frequencies = np.zeros(word_codes.max(initial=-1) + 1, np.int64)
    np.add.at(frequencies, word_codes, 1)
    return [
        *word_totals,
        len(frequencies),
        frequencies.max(initial=0),
        _count_distinct_trigrams(word_codes),
        len(line_codes),
        line_codes.max(initial=-1) + 1,
        *class_counts[:-1],
    ]


def features(texts: pa.Array) -> np.ndarray:
    """Return one row per text, with columns in ``FEATURE_NAMES`` order. Empty texts yield zeros."""
    data, offsets = ragged.flatten_bytes(texts)
    lengths = np.diff(offsets)
    is_short = lengths <= _PORTION_BYTES
    counts = np.zeros((len(texts), 7 + len(_BYTE_CLASSES)), int)
    counts[is_short] = _batch_counts(
        texts if is_short.all() else texts.filter(is_short)
    )
    for row in np.flatnonzero(~is_short):
        counts[row] = _long_text_counts(data[offsets[row] : offsets[row + 1]])
    (
        words,
        short_words,
        distinct_words,
        top_word_count,
        distinct_trigrams,
        lines,
        distinct_lines,
    ) = counts.T[:7]
    class_counts = counts.T[7:]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    columns = [
        np.log1p(words),
        safe_divide(lengths - class_counts[0], words),
        safe_divide(short_words, words),
        safe_divide(distinct_words, words),
        safe_divide(top_word_count, words),
        safe_divide(np.maximum(words - 2, 0) - distinct_trigrams, words - 2),
        safe_divide(words, lines),
        safe_divide(lines - distinct_lines, lines),
        *safe_divide(class_counts, lengths),
    ]
    return np.column_stack(columns).astype(np.float32)
