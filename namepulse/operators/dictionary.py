"""Entity extraction by joining the tokens of each text with a gazetteer.

A gazetteer entry matches wherever its tokens occur consecutively, ignoring case and any
punctuation between them. Matches may overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.functions.payloads import with_column_evaluated_once
from namepulse.functions.text import normalize_name, tokens
from namepulse.operators.skew import salted_join
from namepulse.settings import ENTITY_TYPES
from namepulse.sources.workspace import Workspace

BROADCAST_THRESHOLD_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 64
_NUM_SALTS = 32

# Lowercase letters, such as ß and ı, that do not survive an upper/lower case round trip.
_IRREGULAR_CASE_LETTERS = "".join(
    char
    for char in map(chr, range(0x10000))
    if char.islower() and char.upper().lower() != char
)


class Dictionary:
    """Gazetteer-based entity extractor for batch and streaming DataFrames.

    The gazetteer size is measured once. Up to ``broadcast_bytes``, it is broadcast and the texts
    are never shuffled: each token is joined with the first tokens of all entries, and candidate
    phrases are built only for those hits. A larger gazetteer is matched against all n-grams of
    the texts with a salted shuffle join.
    """

    def __init__(
        self,
        gazetteer: DataFrame,
        workspace: Workspace,
        types: tuple[str, ...] = ENTITY_TYPES,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> None:
        row_bytes = (
            F.octet_length("phrase") + F.octet_length("entity") + _ROW_OVERHEAD_BYTES
        )
        self._names, metrics = workspace.save_measured(
            _prepare_gazetteer(gazetteer, types),
            size=F.sum(row_bytes),
            lengths=F.collect_set("token_count"),
        )
        self._lengths = sorted(metrics.get("lengths") or [1])
        self.is_broadcast = (metrics.get("size") or 0) <= broadcast_bytes
        if self.is_broadcast:
            head_token = F.substring_index("phrase", " ", 1).alias("_head")
            self._heads = workspace.save(
                self._names.select(head_token, "token_count").distinct()
            )

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return one row per occurrence of a gazetteer entry in ``content``.

        Adds ``first_token`` (zero-based), ``token_count``, ``phrase``, ``entity`` and
        ``entity_type`` to the other columns.
        """
        passthrough_cols = [name for name in texts.columns if name != "content"]
        matched = self._look_up(
            self._phrases(_tokenize_texts(texts)), [*passthrough_cols, "first_token"]
        )
        return matched.select(
            *passthrough_cols,
            "first_token",
            "token_count",
            "phrase",
            "entity",
            "entity_type",
        )

    def mentions(self, texts: DataFrame) -> DataFrame:
        """Return each text's distinct ``entity`` and ``entity_type`` with its other columns.

        Mentions are deduplicated within each input row, which needs no shuffle or streaming state.
        """
        passthrough_cols = [name for name in texts.columns if name != "content"]
        tokenized = _tokenize_texts(texts)
        if self.is_broadcast:
            matched = self._look_up(self._phrases(tokenized), passthrough_cols).filter(
                _is_first_occurrence()
            )
            full_text = _join_with_padding(F.col("_tokens"))
        else:
            phrases = tokenized.withColumn(
                "phrase", F.explode(self._distinct_phrases())
            )
            text_if_irregular = F.when(
                _has_irregular_case(F.col("phrase")),
                _join_with_padding(F.col("_tokens")),
            )
            matched = self._look_up(
                phrases.withColumn("_whole_text", text_if_irregular), passthrough_cols
            )
            full_text = F.col("_whole_text")
        is_duplicate_variant = F.col("twins").isNotNull() & F.regexp_like(
            full_text, "twins"
        )
        return matched.filter(~is_duplicate_variant).select(
            *passthrough_cols, "entity", "entity_type"
        )

    def _phrases(self, tokenized: DataFrame) -> DataFrame:
        candidates = tokenized.select(
            "*", F.posexplode("_tokens").alias("first_token", "_head")
        )
        if self.is_broadcast:
            candidates = candidates.join(F.broadcast(self._heads), "_head")
        else:
            candidates = candidates.withColumn(
                "token_count", F.explode(F.lit(self._lengths))
            )
        in_bounds = candidates.filter(
            F.col("first_token") + F.col("token_count") <= F.size("_tokens")
        )
        return in_bounds.withColumn(
            "phrase", _slice_phrase(F.col("first_token"), F.col("token_count"))
        )

    def _distinct_phrases(self) -> Column:
        def build_ngrams(length: int) -> Column:
            start_tokens = F.slice(
                "_tokens", 1, F.greatest(F.size("_tokens") - length + 1, F.lit(0))
            )
            return F.transform(
                start_tokens, lambda _, position: _slice_phrase(position, F.lit(length))
            )

        return F.array_distinct(F.concat(*map(build_ngrams, self._lengths)))

    def _look_up(self, phrases: DataFrame, salt_cols: list[str]) -> DataFrame:
        phrases = phrases.drop("token_count")
        if self.is_broadcast:
            return phrases.join(F.broadcast(self._names), "phrase")
        return salted_join(
            phrases, self._names.hint("merge"), ["phrase"], salt_cols, F.lit(_NUM_SALTS)
        )


def _prepare_gazetteer(gazetteer: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Return the distinct ``phrase``, ``entity`` and ``entity_type`` of the valid gazetteer rows.

    Several phrases can normalize to one entity, as "ırak" and "irak" do to "Irak". Each later
    variant gets a regex for the earlier ones in ``twins``, so a text with several counts once.
    """
    phrase = F.concat_ws(" ", tokens("surface"))
    entries = with_column_evaluated_once(
        gazetteer.filter(F.col("entity_type").isin(*types)), "phrase", phrase
    )
    variant = F.struct(
        _has_irregular_case(F.col("phrase")).alias("irregular"), "phrase"
    )
    variants = (
        entries.filter(F.col("phrase") != "")
        .groupBy(normalize_name("surface").alias("entity"), "entity_type")
        .agg(F.sort_array(F.collect_set(variant))["phrase"].alias("phrases"))
        .select("*", F.posexplode("phrases").alias("earlier", "phrase"))
    )
    earlier_variants_regex = F.format_string(
        " (%s) ", F.array_join(F.slice("phrases", 1, "earlier"), "|")
    )
    return variants.select(
        "phrase",
        F.size(F.split("phrase", " ")).alias("token_count"),
        "entity",
        "entity_type",
        F.when(F.col("earlier") > 0, earlier_variants_regex).alias("twins"),
    )


def _is_first_occurrence() -> Column:
    """Check whether a match is its phrase's first occurrence. The first token usually suffices."""
    is_first_head = (
        F.array_position("_tokens", F.col("_head")) == F.col("first_token") + 1
    )
    prefix_tokens = F.slice(
        "_tokens", 1, F.col("first_token") + F.col("token_count") - 1
    )
    return is_first_head | ~_join_with_padding(prefix_tokens).contains(
        _join_with_padding(F.col("phrase"))
    )


def _has_irregular_case(phrase: Column) -> Column:
    return phrase.rlike(rf"(?<!\p{{Ll}})[{_IRREGULAR_CASE_LETTERS}]")


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    return with_column_evaluated_once(texts, "_tokens", tokens("content")).drop(
        "content"
    )


def _slice_phrase(first_token: Column, token_count: Column) -> Column:
    return F.concat_ws(" ", F.slice("_tokens", first_token + 1, token_count))


def _join_with_padding(words: Column) -> Column:
    return F.concat_ws(" ", F.lit(""), words, F.lit(""))
