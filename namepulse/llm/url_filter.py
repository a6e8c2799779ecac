"""Allow or block URLs by rule, falling back to a classifier trained on the rule-labelled URLs.

Two character n-gram language models are trained, one on accepted and one on rejected URLs. A URL's
score is their log-likelihood ratio per character. Hosts are split into two folds, each scored by
the models of the other, so every labelled URL gets an out-of-fold score for calibrating the
probability and the cutoff. N-grams are counted in one pass with partial aggregation; scoring needs
no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.llm import ragged
from namepulse.llm.frames import quoted_col, aggregate_counts, with_arrow_columns

ALLOW, BLOCK = "allow", "block"

# The models' case-insensitive alphabet. All characters in a string map to the same symbol.
_CHAR_CLASSES = (
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    string.digits,
)
_CHAR_CLASSES += tuple("./-_?=&%#:@~")
_BOUNDARY, _OTHER = 0, 1
_NUM_SYMBOLS = len(_CHAR_CLASSES) + 2
_BYTE_TO_SYMBOL = np.full(256, _OTHER, np.int32)
for _symbol, _characters in enumerate(_CHAR_CLASSES, start=2):
    _BYTE_TO_SYMBOL[list(_characters.encode())] = _symbol

# Caps the broadcast table at 2 * 41 ** 4 entries (23 MB), regardless of the crawl size.
_MAX_ORDER = 3
_BINS_PER_NAT = 256


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    url, pattern = F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(url, pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return host, F.regexp_extract(url, pattern, 2)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the name (``rule``) and ``verdict`` of the longest matching rule.

    Block rules win ties. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = parse_host_and_path(quoted_col(url_col))
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )

    def get_first_match(attribute: str) -> Column:
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in ranked_rules:
            case_expr = case_expr.when(
                rule.fits(F.col("host"), F.col("path")), getattr(rule, attribute)
            )
        return case_expr

    parsed_df = pages.withColumns({"host": host, "path": path})
    return parsed_df.withColumns(
        {"rule": get_first_match("name"), "verdict": get_first_match("verdict")}
    )


@dataclass(frozen=True)
class MaskedUrlParts:
    """The URL parts that are masked from the models, in addition to the scheme."""

    top_level_domain: bool = False
    path_segments: int = 0

    @classmethod
    def from_rules(cls, rules: Sequence[Rule]) -> MaskedUrlParts:
        """Mask the URL parts that ``rules`` can match across many hosts.

        These parts leak the label: a model that saw them would memorize the rule patterns. Holding
        out hosts does not reveal the leakage, because they were labelled by the same patterns.
        """
        depths = (sum(map(bool, rule.path.split("/"))) for rule in rules)
        return cls(any("." not in rule.host for rule in rules), max(depths, default=0))

    def spelling(self, url_col: str) -> Column:
        """Return the URL as binary, with the scheme and the masked parts removed."""
        text = F.regexp_replace(
            F.coalesce(quoted_col(url_col), F.lit("")), r"^\w+://", ""
        )
        if self.top_level_domain:
            text = F.regexp_replace(text, r"\A([^/?#]*)\.[^./?#]*+", "$1")
        if self.path_segments:
            segments_pattern = rf"(?:/[^/?#]*+){{1,{self.path_segments}}}"
            text = F.regexp_replace(text, rf"\A([^/?#]*+){segments_pattern}", "$1")
        return text.cast("binary")


def _host_fold(url_col: str) -> Column:
    """Assign fold 0 or 1 by hashing the host, so that all URLs of a host share a fold."""
    host = F.regexp_extract(
        MaskedUrlParts().spelling(url_col).cast("string"), r"\A[^/?#]*", 0
    )
    return (F.crc32(F.lower(host)) % 2).cast("int")


def _encode_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-encoded n-grams and their offsets per URL.

    Each character and each end-of-URL marker forms an n-gram with the ``order`` symbols before it.
    """
    data, offsets = ragged.flatten_bytes(urls)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(urls)) * (order + 1) + order
    symbols = np.full(len(data) + len(urls) * (order + 1), _BOUNDARY, np.int32)
    symbols[ragged.concat_ranges(starts, lengths)] = _BYTE_TO_SYMBOL[data]
    positions = ragged.concat_ranges(starts, lengths + 1)
    ngrams = sum(
        symbols[positions - lag] * _NUM_SYMBOLS**lag for lag in range(order + 1)
    )
    return ngrams, ragged.lengths_to_offsets(lengths + 1)


def _log_probabilities(counts: np.ndarray, order: int, min_context: int) -> np.ndarray:
    """Compute n-gram log-probabilities with Witten-Bell interpolation.

    A context seen fewer than ``min_context`` times backs off to its suffix, so the effective order
    varies: frequent contexts use all characters, and rare ones fewer or none.
    """
    probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for context_length in range(order + 1):
        ngram_counts = counts.reshape(
            -1, _NUM_SYMBOLS**context_length, _NUM_SYMBOLS
        ).sum(axis=0)
        ngram_counts[ngram_counts.sum(axis=1) < min_context] = 0
        num_successors = np.maximum(np.count_nonzero(ngram_counts, axis=1), 1)[:, None]
        backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + num_successors * backoff_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + num_successors
        )
    return np.log(probs).ravel().astype(np.float32)


def _fit_platt_scaling(
    scores: np.ndarray, rejected_counts: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to binned scores, using Platt's targets."""
    positives = rejected_counts.sum()
    negatives = (totals - rejected_counts).sum()
    smoothed_targets = rejected_counts * (positives + 1) / (positives + 2) + (
        totals - rejected_counts
    ) / (negatives + 2)
    design = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (totals * probs * (1 - probs))) @ design + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (smoothed_targets - totals * probs))
        weights += step / max(1.0, np.abs(design @ step).max() / 8)
    return float(weights[0]), float(weights[1])


def _select_threshold(
    bins: np.ndarray, accepted_counts: np.ndarray, max_fpr: float
) -> float:
    """Return the lowest upper bin edge whose false positive rate is at most ``max_fpr``."""
    false_positives = accepted_counts.sum() - np.cumsum(accepted_counts)
    return (
        float(bins[np.argmax(false_positives <= max_fpr * accepted_counts.sum())] + 0.5)
        / _BINS_PER_NAT
    )


@dataclass(frozen=True)
class UrlModel:
    """A log-likelihood ratio for each host fold and n-gram, plus the calibration parameters."""

    log_ratios: np.ndarray
    order: int
    hidden: MaskedUrlParts = MaskedUrlParts()
    slope: float = 1.0
    intercept: float = 0.0
    cutoff: float = -math.inf

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        is_rejected: Column,
        url_col: str = "url",
        order: int = _MAX_ORDER,
        min_context: int = 3,
        hidden: MaskedUrlParts = MaskedUrlParts(),
        false_blocks: float = 0.05,
    ) -> UrlModel:
        """Train on all ``examples`` where ``is_rejected`` is not null.

        A URL is never scored with counts from its own host, which would extend a verdict on some
        pages to the whole site. ``false_blocks`` is the maximum false positive rate: the fraction
        of accepted examples allowed to exceed ``cutoff``. If either fold is missing a class, every
        URL scores 0.
        """
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
        if not 0 <= false_blocks <= 1:
            raise ValueError("false_blocks must lie between 0 and 1")
        labelled_df = examples.filter(is_rejected.isNotNull()).select(
            quoted_col(url_col).alias("url"), is_rejected.cast("int").alias("rejected")
        )
        num_ngrams = _NUM_SYMBOLS ** (order + 1)

        def count_ngrams(
            table: np.ndarray, urls: pa.Array, model_indices: pa.Array
        ) -> None:
            ngrams, offsets = _encode_ngrams(urls, order)
            np.add.at(
                table,
                ngrams
                + num_ngrams * np.repeat(model_indices.to_numpy(), np.diff(offsets)),
                1,
            )

        model_index = 2 * _host_fold("url") + F.col("rejected")
        masked_df = labelled_df.select(
            hidden.spelling("url").alias("url"), model_index.alias("model")
        )
        counts = aggregate_counts(masked_df, 4 * num_ngrams, count_ngrams).reshape(
            2, 2, num_ngrams
        )
        log_ratios = np.zeros((2, num_ngrams), np.float32)
        if not counts.any(axis=2).all():
            return cls(log_ratios, order, hidden)
        for fold in (0, 1):
            accepted_log_probs, rejected_log_probs = (
                _log_probabilities(class_counts, order, min_context)
                for class_counts in counts[1 - fold]
            )
            log_ratios[fold] = rejected_log_probs - accepted_log_probs
        return cls(log_ratios, order, hidden)._calibrated(labelled_df, false_blocks)

    def _calibrated(self, labelled_df: DataFrame, false_blocks: float) -> UrlModel:
        # Scores are means of table entries, so the table's range bounds the number of bins collected.
        histogram = (
            self.score(labelled_df, keep=["rejected"])
            .groupBy(F.round(F.col("log_ratio") * _BINS_PER_NAT).alias("bin"))
            .agg(F.sum("rejected"), F.count("*"))
            .collect()
        )
        bins, rejected_counts, totals = (
            np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        slope, intercept = _fit_platt_scaling(
            bins / _BINS_PER_NAT, rejected_counts, totals
        )
        cutoff = _select_threshold(bins, totals - rejected_counts, false_blocks)
        return replace(self, slope=slope, intercept=intercept, cutoff=cutoff)

    def score(
        self, pages: DataFrame, url_col: str = "url", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``log_ratio`` (per character) and ``reject_probability``. Null URLs count as empty."""
        model_bc = pages.sparkSession.sparkContext.broadcast(self)

        def score_batch(urls: pa.Array, folds: pa.Array) -> list[np.ndarray]:
            model = model_bc.value
            ngrams, offsets = _encode_ngrams(urls, model.order)
            ngram_log_ratios = model.log_ratios[
                np.repeat(folds.to_numpy(), np.diff(offsets)), ngrams
            ]
            totals = np.add.reduceat(ngram_log_ratios, offsets[:-1], dtype=np.float64)
            log_ratio = totals / np.diff(offsets)
            return [
                log_ratio,
                (1 + np.tanh((model.slope * log_ratio + model.intercept) / 2)) / 2,
            ]

        score_schema = "log_ratio double, reject_probability double"
        return with_arrow_columns(
            pages,
            [self.hidden.spelling(url_col), _host_fold(url_col)],
            score_schema,
            score_batch,
            keep,
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    threshold: float = 0.5,
    model: UrlModel | None = None,
) -> DataFrame:
    """Add the columns of ``apply_url_rules`` and ``UrlModel.score``, with a non-null ``verdict``.

    A matching rule takes precedence. Otherwise a URL is blocked if its ``reject_probability``
    exceeds ``threshold`` and its ``log_ratio`` exceeds the model's cutoff. The probability alone
    would block nearly everything when most rule matches are blocks. If no ``model`` is given, one
    is trained on the rule-labelled URLs, with the parts that rules match across hosts masked; if
    those URLs all have the same label, the model blocks nothing.

    Null URLs count as empty, duplicate rows get the same verdict, and empty input gives empty
    output. URLs are never truncated, and existing columns with the output names are overwritten.
    """
    labelled_df = apply_url_rules(pages, rules, url_col)
    masked_parts = MaskedUrlParts.from_rules(rules)
    model = model or UrlModel.fit(
        labelled_df, F.col("verdict") == BLOCK, url_col, hidden=masked_parts
    )
    should_block = (F.col("reject_probability") > threshold) & (
        F.col("log_ratio") > model.cutoff
    )
    model_verdict = F.when(should_block, BLOCK).otherwise(ALLOW)
    return model.score(labelled_df, url_col).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )
