"""Tokenization and hashed token features, implemented as column expressions.

A token is a run of letters, marks and digits, or any other single non-whitespace character.
Features are hashed into a fixed number of buckets, so there is no vocabulary to build or truncate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.functions.payloads import with_column_evaluated_once
from namepulse.functions.text import WHITESPACE_CHAR_CLASS, collapse_whitespace

NUM_FEATURE_ROWS = 2**18

# Feature templates. Each combines attributes of the tokens at these relative offsets.
FEATURES = (
    *(f"word {offset}" for offset in range(-3, 4)),
    *(f"shape {offset}" for offset in range(-2, 3)),
    *(f"ending{size} 0" for size in (2, 3, 4)),
    "ending3 1",
    "shape 0,size 0",
    "word -2,word -1",
    "word -3,word -2,word -1",
    "word 1,word 2",
    "word 1,word 2,word 3",
    "word -1,word 0",
    "word 0,word 1",
    "word -1,word 1",
    "word -1,shape 0",
    "shape 0,word 1",
    "shape -1,word 0",
    "word 0,shape 1",
    "shape -1,shape 0",
    "shape 0,shape 1",
    "shape -1,shape 0,shape 1",
    "shape 0,shape 1,word 2",
    "word -2,shape -1,shape 0",
)

_CONTEXT_RADIUS = 3
_TOKEN_PATTERN = rf"(?:[\p{{L}}\p{{M}}\p{{N}}]++|[^{WHITESPACE_CHAR_CLASS}])"
_SPACED_TOKEN_PATTERN = rf"\G[{WHITESPACE_CHAR_CLASS}]*+{_TOKEN_PATTERN}"
# A word shape collapses each run of a character class to one symbol: "McKay25" -> "AaAa9".
_SHAPE_REPLACEMENTS = {
    r"[\p{Lu}\p{Lt}]++": "A",
    r"[\p{Ll}\p{M}]++": "a",
    r"[\p{Lo}\p{Lm}]++": "字",
    r"\p{N}++": "9",
}


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _shapes(text: Column) -> Column:
    """Return each token's shape, with a leading space unless it directly follows another token."""
    for pattern, symbol in _SHAPE_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, symbol)
    return _all(collapse_whitespace(F.concat(F.lit(" "), text)), _SPACED_TOKEN_PATTERN)


def _hash_token_attributes(word: Column, shape: Column) -> Column:
    attributes = {
        "word": word,
        "shape": shape,
        "size": F.least(F.length(word), F.lit(8)),
    }
    attributes |= {
        f"ending{size}": F.substring(word, -size, size) for size in (2, 3, 4)
    }
    return F.struct(
        *(F.xxhash64(value).alias(name) for name, value in attributes.items())
    )


def _build_feature_indices() -> Column:
    """Build the feature indices of all ``_words``. SQL is much faster to construct than Columns."""

    def build_index_sql(template_id: int, template: str) -> str:
        parts = map(str.split, template.split(","))
        hash_args = ", ".join(
            f"_padded[_at + {_CONTEXT_RADIUS + int(offset)}].{name}"
            for name, offset in parts
        )
        return f"hash({template_id}, {hash_args}) & {NUM_FEATURE_ROWS - 1}"

    indices_sql = ", ".join(
        build_index_sql(i, template) for i, template in enumerate(FEATURES)
    )
    return F.expr(f"flatten(transform(_words, (_word, _at) -> array({indices_sql})))")


def with_tokens(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``tokens``, a struct of arrays describing the tokens of ``text``; null counts as empty.

    ``advances`` holds the deltas between token end offsets and ``lengths`` the token lengths, both
    in code points. ``features`` holds each token's weight matrix row indices in ``FEATURES`` order.
    """
    rows = with_column_evaluated_once(rows, "_text", F.coalesce(text, F.lit("")))
    text = F.col("_text")
    rows = with_column_evaluated_once(rows, "_words", _all(text, _TOKEN_PATTERN))
    lowercased = F.transform("_words", lambda word: F.lower(word))
    attributes = F.zip_with(lowercased, _shapes(text), _hash_token_attributes)
    padding = F.array_repeat(
        _hash_token_attributes(F.lit(""), F.lit("")), _CONTEXT_RADIUS
    )
    rows = with_column_evaluated_once(
        rows, "_padded", F.concat(padding, attributes, padding)
    )
    tokens = F.struct(
        F.transform(
            _all(text, _SPACED_TOKEN_PATTERN), lambda token: F.length(token)
        ).alias("advances"),
        F.transform("_words", lambda word: F.length(word)).alias("lengths"),
        _build_feature_indices().alias("features"),
    )
    return rows.withColumn("tokens", tokens).drop("_text", "_words", "_padded")
