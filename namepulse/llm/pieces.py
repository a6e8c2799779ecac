"""Load tokenizer files and split texts into pieces that can be tokenized independently.

Only about a tenth of the words in a batch are distinct. Tokenizing each distinct word once and
copying its token IDs to every occurrence gives the same IDs for a fraction of the work.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from namepulse.llm import ragged
from namepulse.llm.frames import text_or_empty

# Larger batches have a higher share of duplicate words.
BATCH_BYTES = 20 * 2**20

# Split pattern of tokenizers with end-of-word suffixes. Like the byte-level pattern, it has no
# lookbehind and ends a token wherever whitespace follows a non-whitespace character.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file on the driver. Its content is broadcast, so executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def load(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation, padding or threading (Spark runs a task per core)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def to_valid_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing null with empty and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name)).cast("binary")


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


@dataclass(frozen=True)
class TokenizerCapabilities:
    """Capabilities derived from a tokenizer's configuration.

    ``can_cut``: no token or normalization crosses the split points used by ``Pieces``.
    ``keeps_bytes``: in addition, a text's tokens reproduce its bytes exactly.
    """

    can_cut: bool
    keeps_bytes: bool

    @classmethod
    def of(cls, definition: str) -> TokenizerCapabilities:
        config = json.loads(definition)
        normalizers = _steps(config["normalizer"], "normalizers")
        pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
        last_step = pre_tokenizers[-1] if pre_tokenizers else {}
        is_byte_level = (
            last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
        )
        uses_builtin_regex = (
            is_byte_level
            and len(pre_tokenizers) == 1
            and last_step.get("use_regex", True)
        )
        can_cut = (
            (
                uses_builtin_regex
                or (is_byte_level and pre_tokenizers[:-1] == [_WORD_SPLIT])
            )
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["content"].split() != [token["content"]]
                for token in config["added_tokens"]
            )
        )
        model = config["model"]
        has_word_markers = model.get("end_of_word_suffix") or model.get(
            "continuing_subword_prefix"
        )
        is_plain_bpe = (
            model.get("type") == "BPE"
            and not has_word_markers
            and not model.get("dropout")
        )
        return cls(
            can_cut, can_cut and uses_builtin_regex and is_plain_bpe and not normalizers
        )


def is_cut(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check which ``positions`` hold ASCII whitespace after a known non-whitespace character."""
    prev_byte = data[positions - 1]
    follows_two_byte_char = (prev_byte >= 0x80) & (
        data[np.maximum(positions - 2, 0)] >= 0xC3
    )
    follows_non_whitespace = (
        (prev_byte > 0x20) & (prev_byte < 0x80)
    ) | follows_two_byte_char
    return (positions > 0) & _IS_WHITESPACE[data[positions]] & follows_non_whitespace


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces: ``codes`` index ``distinct``; text i starts at ``offsets[i]``."""

    distinct: pa.Array
    codes: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split: bool = True) -> Pieces:
        data, offsets = ragged.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if split:
            candidates = np.flatnonzero(data <= 0x20)
            is_boundary[candidates[is_cut(data, candidates)]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = ragged.binary_rows(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices, np.searchsorted(boundaries, offsets)
        )

    def expand(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the IDs and offsets of the distinct pieces into those of the full texts."""
        id_bytes, piece_offsets = ragged.flatten_bytes(
            ragged.binary_rows(ids, offsets).take(self.codes)
        )
        return id_bytes.view(ids.dtype), piece_offsets[self.offsets] // ids.itemsize
