"""Whitespace handling, tokenization and entity name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namepulse.settings import MAX_TEXT_CHARS

# Unicode whitespace plus U+001C-U+001F. Spark's built-in trim removes only the ASCII space.
_WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
WHITESPACE_CHAR_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
_CASED_CHAR_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null, empty or all whitespace. Never returns null."""
    return F.coalesce(strip(text) != "", F.lit(False))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"[{WHITESPACE_CHAR_CLASS}]++", " ")


def normalize_name(name: Column | str) -> Column:
    """Collapse whitespace and title-case, so that ``"AT&T  inc"`` becomes ``"At&T Inc"``.

    A word starts after any uncased character, but ``initcap`` only splits on spaces. The other
    word boundaries are therefore temporarily marked with a tab and a space, which is safe because
    collapsing whitespace has already removed any tabs. Most names are already normalized and take
    a fast path that skips these steps.
    """
    name = F.col(name) if isinstance(name, str) else name
    collapsed = collapse_whitespace(strip(name))
    marked = F.regexp_replace(
        collapsed, f"([^ {_CASED_CHAR_CLASS}])(?=[{_CASED_CHAR_CLASS}])", "$1\t "
    )
    title_cased = F.replace(F.initcap(marked), F.lit("\t "), F.lit(""))
    return F.when(name.rlike(r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"), name).otherwise(
        title_cased
    )


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), 0)


def article_content(max_chars: int | None = MAX_TEXT_CHARS) -> Column:
    """Build the input for entity extraction: ``headline`` and ``body``, separated by a space."""
    content = F.concat_ws(" ", "headline", F.coalesce("body", F.lit("")))
    return content if max_chars is None else F.substring(content, 1, max_chars)
