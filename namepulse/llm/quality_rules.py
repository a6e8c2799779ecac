"""Document quality filters with a statistical guarantee on the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). One third of the labelled documents is used
to propose candidate cutoff sets, ordered from lenient to strict. The other two thirds are held out
to test each set per stratum with an exact binomial test. Each stratum gets the strictest set that
passes along with all preceding sets (fixed-sequence testing). The error level is divided among the
strata (Bonferroni correction), so the guarantee holds for all strata simultaneously.

Documents are processed with built-in Spark functions only, and text metrics require no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.llm.frames import (
    WORD_PATTERN,
    PassthroughColumns,
    quoted_col,
    fold,
    let,
    text_or_empty,
)
from namepulse.operators.skew import salted_join
from namepulse.sources.workspace import Workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule is an integer percentage, given as (numerator, denominator, scale). Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars", 1),
    "capitals": ("n_capitals", "word_chars", 1),
    "duplicate_lines": ("n_dup_lines", "n_lines", 1),
    "repeated_words": ("n_repeat_words", "n_words", 1),
    "long_words": ("word_chars", "n_words", 25),
}
# One weight per candidate cutoff set: the bad documents a rule must reject per false rejection.
_PENALTY_WEIGHTS = (16, 4, 1)
_NO_CUTOFF = 100
# Number of binomial CDF terms per batch. Each batch is evaluated within a single partition.
_TERM_BATCH_SIZE = 4096
# Broadcast the levels table up to this many strata; above that, use a salted join.
BROADCAST_STRATA = 100_000

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def _filter_adjacent_duplicates(items: Column, key) -> Column:
    """Sort the array and return the elements whose ``key`` equals that of an adjacent element."""

    def filter_sorted(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Each trigram's hash and position are packed into the high and low 32 bits of a long, which is
    cheap to sort. Only the few candidates with matching hashes are then compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda pos: F.shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos,
    )
    candidate_positions = F.transform(
        _filter_adjacent_duplicates(
            packed_hashes, lambda packed: F.shiftright(packed, 32)
        ),
        lambda packed: packed.bitwiseAND(2**31 - 1).cast("int"),
    )
    trigrams = F.transform(
        candidate_positions,
        lambda pos: F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("at")
        ),
    )
    duplicates = _filter_adjacent_duplicates(trigrams, lambda trigram: trigram["text"])
    positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2)
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _compute_text_counts(text: Column) -> Column:
    def compute_word_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def compute_line_counts(lines: Column) -> Column:
        duplicate_count = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), duplicate_count.alias("n_dup_lines")
        )

    def count_matching_chars(pattern: str) -> Column:
        return F.length(
            F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0))
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        let(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_word_counts
        ).alias("words"),
        let(lines, compute_line_counts).alias("lines"),
        count_matching_chars("[#*$%&|<>]").alias("n_symbols"),
        count_matching_chars(r"\p{Lu}").alias("n_capitals"),
    )


def with_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add text metric columns and a ``base_failed`` flag for documents that fail the fixed rules.

    ``n_words`` counts tokens delimited by ASCII whitespace, and ``word_chars`` their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in trigrams that occur more than once. Null text has no words
    and therefore fails. Rows are processed independently and never truncated. Existing columns
    with the same names as the output columns are overwritten.
    """
    passthrough = PassthroughColumns.of(
        docs, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )
    # Use a generator expression so the optimizer does not recompute the counts for each reference.
    counts_df = docs.select(
        *passthrough.columns,
        F.inline(F.array(_compute_text_counts(text_or_empty(text)))),
    )
    counts_df = counts_df.select("*", "words.*", "lines.*")
    counts_df = counts_df.withColumns(
        {name: F.col(name).cast("long") for name in _COUNT_COLUMNS}
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return passthrough.restore(counts_df).withColumn("base_failed", failed)


def _rule_percent(rule: str) -> Column:
    numerator, denominator, scale = RULES[rule]
    percent = (
        100 * F.col(numerator) / (scale * F.greatest(F.col(denominator), F.lit(1)))
    )
    return F.least(F.ceil(percent), F.lit(100)).cast("int")


def _failed_rules(cutoffs: dict[str, int]) -> Column:
    violations = [
        F.when(_rule_percent(rule) > cutoff, rule) for rule, cutoff in cutoffs.items()
    ]
    return F.array_compact(F.array(*violations))


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly for n <= 20, otherwise by Stirling's series (accurate to 14 digits)."""
    x = n.cast("double")
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * x**2)) / x**2) / x**2) / x
    stirling = (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)


def with_binomial_cdf(df: DataFrame, rate: float) -> DataFrame:
    """Add ``p_value``, the binomial probability of at most ``failures`` in ``trials``.

    Input rows must be distinct. Each term is exploded into its own row, so the sum for a very
    large stratum is distributed across tasks.
    """
    failures, trials, batch_start, k = map(F.col, ("failures", "trials", "first", "k"))
    batches_df = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), failures, F.lit(_TERM_BATCH_SIZE)))
    )
    terms_df = batches_df.repartition(*batches_df.columns).withColumn(
        "k",
        F.explode(
            F.sequence(
                batch_start, F.least(batch_start + _TERM_BATCH_SIZE - 1, failures)
            )
        ),
    )
    log_binom_coeff = (
        _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
    )
    pmf = F.exp(log_binom_coeff + k * math.log(rate) + (trials - k) * math.log1p(-rate))
    return terms_df.groupBy(*df.columns).agg(
        F.least(F.sum(pmf), F.lit(1.0)).alias("p_value")
    )


def _propose_cutoffs(train_df: DataFrame) -> list[dict[str, int]]:
    """Return one cutoff set per penalty weight, using a histogram of at most 202 rows per rule."""
    percents = F.create_map(
        *(expr for rule in RULES for expr in (F.lit(rule), _rule_percent(rule)))
    )
    histogram_df = (
        train_df.select(F.explode(percents), "good")
        .groupBy("key", "value", "good")
        .count()
    )
    counts = Counter({tuple(row[:3]): row[3] for row in histogram_df.collect()})

    def find_best_cutoff(rule: str, penalty: int) -> int:
        gains = {_NO_CUTOFF: 0}
        for cutoff in range(_NO_CUTOFF - 1, -1, -1):
            bad_count = counts[rule, cutoff + 1, False]
            good_count = counts[rule, cutoff + 1, True]
            gains[cutoff] = gains[cutoff + 1] + bad_count - penalty * good_count
        max_gain = max(gains.values())
        best_cutoffs = [cutoff for cutoff, gain in gains.items() if gain == max_gain]
        return best_cutoffs[len(best_cutoffs) // 2] if max_gain > 0 else _NO_CUTOFF

    return [
        {rule: find_best_cutoff(rule, penalty) for rule in RULES}
        for penalty in _PENALTY_WEIGHTS
    ]


@dataclass(frozen=True)
class Thresholds:
    """Candidate ``cutoffs`` and a materialized table of the strictness level for each stratum.

    ``levels`` has the columns ``stratum``, ``holdout`` (the number of held-out good documents),
    ``p_values`` (one per cutoff set) and ``level`` (the number of sets passed before the first
    failure).
    """

    cutoffs: list[dict[str, int]]
    levels: DataFrame
    strata: int

    @classmethod
    def calibrate(
        cls,
        metrics_df: DataFrame,
        labels_df: DataFrame,
        stratum: str,
        max_false_rejection: float = 0.05,
        error_level: float = 0.05,
        doc_id: str = "doc_id",
        label: str = "quality",
    ) -> Thresholds:
        """Calibrate cutoffs on all labelled ``with_quality_metrics`` rows that pass the fixed rules.

        With probability at least ``1 - error_level``, no stratum's false rejection rate among such
        documents exceeds ``max_false_rejection``, provided the labelled documents are a random
        sample. A stratum with too few labels to establish this bound gets no cutoffs. Null is
        treated as its own stratum. Null labels and ids are ignored, rows are deduplicated by id,
        and an id with conflicting labels counts as good.
        """
        if not (0 < max_false_rejection < 1 and 0 < error_level < 1):
            raise ValueError(
                "max_false_rejection and error_level must lie between 0 and 1"
            )
        labels_by_id = labels_df.filter(quoted_col(label).isNotNull()).groupBy(
            quoted_col(doc_id).alias("id")
        )
        metrics_struct = F.struct(quoted_col(stratum).alias("stratum"), *_COUNT_COLUMNS)
        passing_by_id = metrics_df.filter(~F.col("base_failed")).groupBy(
            quoted_col(doc_id).alias("id")
        )
        labelled_df = (
            passing_by_id.agg(F.min(metrics_struct).alias("row"))
            .join(labels_by_id.agg(F.max(quoted_col(label) == 1).alias("good")), "id")
            .select("row.*", "good", (fold("id", 3) == 0).alias("proposes"))
        )
        workspace = Workspace(metrics_df.sparkSession, "thresholds")
        labelled_df = workspace.save(labelled_df)
        cutoffs = _propose_cutoffs(labelled_df.filter("proposes"))
        rejection_counts = [
            F.count_if(F.size(_failed_rules(candidate)) > 0) for candidate in cutoffs
        ]
        holdout = labelled_df.filter(F.col("good") & ~F.col("proposes")).groupBy(
            "stratum"
        )
        holdout = holdout.agg(
            F.count("*").alias("trials"), F.array(*rejection_counts).alias("losses")
        )
        tests_df = holdout.select(
            "stratum", "trials", F.posexplode("losses").alias("set", "failures")
        )
        p_values = F.sort_array(F.collect_list(F.struct("set", "p_value")))["p_value"]
        by_stratum = with_binomial_cdf(tests_df, max_false_rejection).groupBy(
            "stratum", F.col("trials").alias("holdout")
        )
        holdout, stats = workspace.save_measured(
            by_stratum.agg(p_values.alias("p_values")), strata=F.count("*")
        )
        num_strata = stats.get("strata", 0)
        passed = F.transform(
            "p_values", lambda p_value: p_value <= error_level / max(num_strata, 1)
        )
        level = F.array_position(F.array_append(passed, False), False) - 1
        return cls(cutoffs, holdout.withColumn("level", level.cast("int")), num_strata)

    def apply(self, metrics_df: DataFrame, stratum: str) -> DataFrame:
        """Add the stratum's ``level``, the ``broken_rules`` at that level, and a ``kept`` flag."""
        passthrough = PassthroughColumns.of(
            metrics_df, "level int, broken_rules array<string>, kept boolean"
        )
        failed_rules_by_level = F.array(*map(_failed_rules, [{}, *self.cutoffs]))
        df = metrics_df.select(
            *passthrough.columns,
            F.struct(quoted_col(stratum).alias("value")).alias("stratum"),
            failed_rules_by_level.alias("by_level"),
            F.xxhash64(*_COUNT_COLUMNS).alias("spread"),
            "base_failed",
        )
        # Wrap the join key in a struct for a null-safe join: structs with null fields compare equal.
        levels_df = self.levels.select(
            F.struct(F.col("stratum").alias("value")).alias("stratum"), "level"
        )
        if self.strata <= BROADCAST_STRATA:
            df = df.join(F.broadcast(levels_df), "stratum", "left")
        else:
            df = salted_join(df, levels_df, ["stratum"], ["spread"], F.lit(256), "left")
        df = df.fillna({"level": 0}).withColumn(
            "broken_rules", F.col("by_level")[F.col("level")]
        )
        passes_all_rules = ~F.col("base_failed") & (F.size("broken_rules") == 0)
        return passthrough.restore(df.withColumn("kept", passes_all_rules))
