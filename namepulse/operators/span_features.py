"""Feature extraction for classifying a marked span of text.

A span covers ``token_count`` words starting at ``first_token``, plus the trailing period if
``dotted``, as in "Inc.". All features are row-level column expressions, so they work on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.functions.payloads import with_column_evaluated_once
from namepulse.functions.text import collapse_whitespace

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_SEPARATOR_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}]"

# A word shape collapses each run of a character class to one symbol: "McKay X-25" -> "AaAa A-9".
_SHAPE_PATTERNS = {
    "A": r"[\p{Lu}\p{Lt}]++",
    "a": r"[\p{Ll}\p{M}]++",
    "X": r"[\p{Lo}\p{Lm}]++",
    "9": r"\p{N}++",
}

# Terms are hashed into this many buckets, so model size is bounded regardless of the training data.
NUM_HASH_BUCKETS = 2**20

# Feature templates. Each concatenates attributes of a span and of its left and right context.
_FEATURES = (
    "name dot",
    "shape dot",
    "first",
    "first length",
    "second",
    "second_last",
    "last dot",
    "last length",
    "ending2",
    "ending3",
    "ending4",
    "left1 left_gap",
    "left2",
    "left2 left1 left_gap",
    "left3 left2 left1 left_gap",
    "right_gap right1",
    "right2",
    "right_gap right1 right2",
    "right_gap right1 right2 right3",
    "left1 left_gap right_gap right1",
    "left1 left_gap shape",
    "shape right_gap right1",
    "left_shape left_gap shape",
    "shape dot right_gap right_shape",
    "left_shape left_gap right_gap right_shape",
)


def with_words(texts: DataFrame) -> DataFrame:
    """Tokenize ``content`` into word, shape and separator arrays. Separator n precedes word n."""
    shape = collapse_whitespace("content")
    for symbol, pattern in _SHAPE_PATTERNS.items():
        shape = F.regexp_replace(shape, pattern, symbol)
    arrays = {
        "_words": F.regexp_extract_all(
            F.lower("content"), F.lit(f"{_WORD_CHAR_PATTERN}++"), 0
        ),
        "_shape_pieces": F.regexp_extract_all("_shape", F.lit("[^AaX9]*+[AaX9]*+"), 0),
        "_shapes": F.regexp_extract_all("_shape", F.lit("[AaX9]++"), 0),
        "_gaps": F.split("_shape", "[AaX9]++"),
    }
    texts = with_column_evaluated_once(texts, "_shape", shape)
    return texts.select(
        "*", F.inline(F.array(F.struct(*(a.alias(n) for n, a in arrays.items()))))
    )


def describe_marked_spans(spans: DataFrame) -> DataFrame:
    """Add the token range, text and shape of ``content`` from ``start_pos`` to ``end_pos``."""
    prefix = F.substring("content", 1, F.col("end_pos"))
    span_text = F.substring(
        "content", F.col("start_pos") + 1, F.col("end_pos") - F.col("start_pos")
    )
    end_token, token_count = (
        F.regexp_count(t, F.lit(f"{_WORD_CHAR_PATTERN}+")) for t in (prefix, span_text)
    )
    token_spans = with_words(spans).withColumns(
        {
            "first_token": end_token - token_count,
            "token_count": token_count,
            "dotted": span_text.endswith("."),
            "span_text": span_text,
        }
    )
    return token_spans.withColumn("_span_shape", _join_span_pieces("_shape_pieces"))


def with_features(spans: DataFrame) -> DataFrame:
    """Add ``terms``, an array with one hashed feature per template in ``_FEATURES``."""
    start = F.col("first_token")
    end = _span_end_token()
    is_multiword = F.col("token_count") > 1
    last_word = F.get("_words", end - 1)
    attributes = {
        "name": F.concat_ws(" ", F.slice("_words", start + 1, F.col("token_count"))),
        "shape": F.col("_span_shape"),
        "dot": F.col("dotted").cast("string"),
        "length": F.col("token_count").cast("string"),
        "first": F.get("_words", start),
        "second": F.when(is_multiword, F.get("_words", start + 1)),
        "second_last": F.when(is_multiword, F.get("_words", end - 2)),
        "last": last_word,
        **{f"ending{size}": F.right(last_word, F.lit(size)) for size in (2, 3, 4)},
        "left_gap": F.get("_gaps", start),
        "right_gap": F.get("_gaps", end),
        "left_shape": F.get("_shapes", start - 1),
        "right_shape": F.get("_shapes", end),
        **{f"left{offset}": F.get("_words", start - offset) for offset in (1, 2, 3)},
        **{f"right{offset}": F.get("_words", end + offset - 1) for offset in (1, 2, 3)},
    }
    enriched = spans.withColumns(
        {f"_part_{name}": value for name, value in attributes.items()}
    )
    terms = [
        F.concat_ws(
            "|", F.lit(str(index)), *(f"_part_{name}" for name in template.split())
        )
        for index, template in enumerate(_FEATURES)
    ]
    hashes = [
        F.pmod(F.xxhash64(term), F.lit(NUM_HASH_BUCKETS)).cast("string")
        for term in terms
    ]
    return with_column_evaluated_once(enriched, "terms", F.array(*hashes)).select(
        *spans.columns, "terms"
    )


def _span_end_token() -> Column:
    return F.col("first_token") + F.col("token_count")


def _join_span_pieces(pieces_col: str) -> Column:
    """Concatenate the span's slice of a separator-plus-word array, minus the leading separator."""
    joined = F.concat_ws(
        "", F.slice(pieces_col, F.col("first_token") + 1, F.col("token_count"))
    )
    return F.regexp_replace(joined, rf"\A{_SEPARATOR_CHAR_PATTERN}+", "")
