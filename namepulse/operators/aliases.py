"""Merge entity name variants that differ by a possessive, punctuation or a one-letter typo.

A name's normalized form (the ``core`` column) is its lowercase letters and digits, without a
trailing possessive. Names of the same type are *aliases* if their normalized forms are equal, or
are long enough and one letter apart. Each name points to the most mentioned name among itself and
its aliases, and the root of that pointer chain is its canonical name. Unlike connected components,
this keeps two frequent names separate even if a rare misspelling links them.

Names are never compared pairwise. Normalized forms are blocked on *deletion keys* (the form with
one letter removed), and an aggregation keeps only the top-ranked form for each key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.operators.ranking import sum_counts_by_entity
from namepulse.operators.skew import HotKeys
from namepulse.sources.workspace import Workspace

# Shorter names that differ by one letter are more often distinct than typos, e.g. Iran and Iraq.
MIN_FUZZY_MATCH_LENGTH = 8

ALIASES_SCHEMA = "entity string, entity_type string, events bigint, canonical string"

_ENTITY_KEY = ["entity", "entity_type"]
_CANONICAL_KEY = ["canonical", "entity_type"]
_DIGEST_BYTES = 32


def normalize_alias(name: Column | str) -> Column:
    """Reduce a normalized name to its match key, e.g. ``Nord-Bank'S`` to ``nordbank``."""
    return F.regexp_replace(
        F.lower(F.regexp_replace(name, r"['’]S\z", "")), r"[^\p{L}\p{N}]++", ""
    )


@dataclass(frozen=True)
class Aliases:
    """Mapping of each name to its event count and canonical name.

    ``names`` follows ``ALIASES_SCHEMA``.
    """

    names: DataFrame

    @classmethod
    def find(
        cls,
        names: DataFrame,
        workspace: Workspace,
        min_fuzzy_length: int = MIN_FUZZY_MATCH_LENGTH,
    ) -> Aliases:
        """Build the mapping from one ``events`` count per ``entity`` and ``entity_type``.

        Ties on event count go to the first name in code point order. A differing digit is never
        treated as a typo, and a name with no letters or digits has no aliases.
        """
        normalized, metrics = workspace.save_measured(
            names.select(
                *_ENTITY_KEY, "events", normalize_alias("entity").alias("core")
            ),
            rows=F.count("*"),
        )
        name_count = metrics.get("rows", 0)
        ranked, metrics = workspace.save_measured(
            _rank_normalized_aliases(normalized), letters=F.sum(F.length("core"))
        )
        fuzzy_candidates = ranked.filter(F.length("core") >= min_fuzzy_length)
        roots = resolve_roots(
            _find_fuzzy_merge_targets(fuzzy_candidates, metrics.get("letters") or 0),
            workspace,
        )
        root_names = ranked.select(
            F.col("id").alias("target"), F.col("head").alias("end")
        )
        roots = HotKeys.find(roots, "target", name_count).join(
            roots, root_names, ["target"], ["id"]
        )
        canonical_lookup = ranked.join(roots, "id", "left").select(
            "core", "entity_type", "head", "end"
        )
        resolved = HotKeys.find(normalized, "core", name_count).join(
            normalized, canonical_lookup, ["core", "entity_type"], ["entity"], "left"
        )
        canonical = F.coalesce("end", "head", "entity").alias("canonical")
        return cls(workspace.save(resolved.select(*_ENTITY_KEY, "events", canonical)))

    @classmethod
    def of_counts(cls, counts: DataFrame, workspace: Workspace) -> Aliases:
        """Build the mapping from stored counts, weighting each name by its total.

        Names without a type are excluded.
        """
        names = sum_counts_by_entity(counts.dropna(subset="entity_type"), "entity_type")
        return cls.find(names.withColumnRenamed("total", "events"), workspace)

    @classmethod
    def of_mentions(cls, mentions: DataFrame, workspace: Workspace) -> Aliases:
        """Build the mapping from mentions, weighting each name by its distinct event count."""
        event_count = F.count_distinct("event_id").alias("events")
        return cls.find(mentions.groupBy(*_ENTITY_KEY).agg(event_count), workspace)

    def review(self) -> DataFrame:
        """Return each name that maps to a different name, for manual review before applying.

        ``difference`` is ``none`` if the normalized forms are equal, ``one letter``, or ``chain``
        if they are only linked transitively. A merge is ``doubtful`` if it is transitive, or if
        the suspected typo has more than one event and at least half the ``canonical_events``,
        since real typos are much rarer than the correct spelling. To undo a merge, drop its row
        from ``names``.
        """
        variants = self.names.filter(F.col("canonical") != F.col("entity"))
        canonical_names = self.names.filter(F.col("canonical") == F.col("entity"))
        canonical_names = canonical_names.select(
            *_CANONICAL_KEY, F.col("events").alias("canonical_events")
        )
        joined = HotKeys.find(variants, "canonical").join(
            variants, canonical_names, _CANONICAL_KEY, ["entity"]
        )
        # With a threshold, levenshtein runs in linear time and returns -1 when it is exceeded.
        edit_distance = F.levenshtein(
            normalize_alias("entity"), normalize_alias("canonical"), 1
        )
        difference = (
            F.when(edit_distance == 0, "none")
            .when(edit_distance == 1, "one letter")
            .otherwise("chain")
        )
        is_frequent = (F.col("events") > 1) & (
            2 * F.col("events") >= F.col("canonical_events")
        )
        return joined.select(
            *self.names.columns,
            "canonical_events",
            difference.alias("difference"),
            ((edit_distance < 0) | (edit_distance == 1) & is_frequent).alias(
                "doubtful"
            ),
        )

    def apply(self, rows: DataFrame, row_count: int | None = None) -> DataFrame:
        """Replace ``entity`` in mentions or counts with its canonical name, if it has one."""
        variants = self.names.filter(F.col("canonical") != F.col("entity"))
        joined = HotKeys.find(rows, "entity", row_count).join(
            rows,
            variants.select(*_ENTITY_KEY, "canonical"),
            _ENTITY_KEY,
            rows.columns,
            "left",
        )
        return joined.withColumn("entity", F.coalesce("canonical", "entity")).select(
            *rows.columns
        )


def merge_aliases(mentions: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the alias mapping of all mentioned names, with each canonical's ``merged_events``.

    An event counts once per name regardless of repeated mentions, and once per canonical name
    regardless of how many of its aliases it mentions.
    """
    distinct_mentions, metrics = workspace.save_measured(
        mentions.select("event_id", *_ENTITY_KEY).distinct(), rows=F.count("*")
    )
    row_count = metrics.get("rows", 0)
    aliases = Aliases.find(
        distinct_mentions.groupBy(*_ENTITY_KEY).agg(F.count("*").alias("events")),
        workspace,
    )
    merged_counts = (
        aliases.apply(distinct_mentions, row_count)
        .groupBy(F.col("entity").alias("canonical"), "entity_type")
        .agg(F.count_distinct("event_id").alias("merged_events"))
    )
    hot_keys = HotKeys.find(aliases.names, "canonical", row_count)
    report = hot_keys.join(aliases.names, merged_counts, _CANONICAL_KEY, ["entity"])
    return report.select(*aliases.names.columns, "merged_events")


def sum_by_canonical_entity(counts: DataFrame, workspace: Workspace) -> DataFrame:
    """Sum stored counts into a ``total`` per canonical ``entity``, across windows and types.

    ``from_variants`` is the part of the total stored under other names, and ``variants`` is the
    number of those names. Counts without a type keep their own name. The input is scanned once.
    """
    totals = sum_counts_by_entity(counts, "entity_type").withColumnRenamed(
        "total", "mention_count"
    )
    totals, metrics = workspace.save_measured(totals, rows=F.count("*"))
    canonicalized = Aliases.of_counts(totals, workspace).apply(
        totals.withColumn("stored_as", F.col("entity")), metrics.get("rows", 0)
    )
    is_variant = F.col("stored_as") != F.col("entity")
    return canonicalized.groupBy("entity").agg(
        F.sum("mention_count").alias("total"),
        F.sum(F.when(is_variant, F.col("mention_count")).otherwise(0)).alias(
            "from_variants"
        ),
        F.count_distinct(F.when(is_variant, F.col("stored_as"))).alias("variants"),
    )


def _rank_normalized_aliases(normalized: DataFrame) -> DataFrame:
    """Return each normalized form with its most mentioned name as ``head``.

    The higher that name ranks, the smaller the ``id``.
    """
    top_name = F.min(F.struct(-F.col("events"), "entity")).alias("best")
    top_names = (
        normalized.filter(F.col("core") != "")
        .groupBy("entity_type", "core")
        .agg(top_name)
    )
    return top_names.orderBy("best").select(
        F.monotonically_increasing_id().alias("id"),
        "entity_type",
        "core",
        F.col("best.entity").alias("head"),
    )


def _build_blocking_key(normalized_name: Column) -> Column:
    """Build a join key from the entity type and a normalized name.

    Long keys are hashed to bound their size, since a name produces one key per letter.
    """
    raw_key = F.concat_ws(" ", "entity_type", normalized_name).cast("binary")
    return F.when(F.length(raw_key) < _DIGEST_BYTES, raw_key).otherwise(
        F.unhex(F.sha2(raw_key, 256))
    )


def _find_fuzzy_merge_targets(candidates: DataFrame, char_count: int) -> DataFrame:
    """Map each ``id`` to the best higher-ranked form one letter away, if any, as ``target``.

    Two forms differ by a substitution if they share a deletion key at the same position, and by an
    insertion if a deletion key of the longer one equals the shorter one.
    """
    position = F.col("gap")
    normalized_name = F.col("core")
    characters = F.posexplode(
        F.regexp_extract_all(normalized_name, F.lit("."), 0)
    ).alias("gap", "left_out")
    deletion_variant = F.concat(
        F.left(normalized_name, position), F.substr(normalized_name, position + 2)
    )
    deletions = (
        candidates.select("*", characters)
        .filter(F.col("left_out").rlike(r"\p{L}"))
        .select(_build_blocking_key(deletion_variant).alias("key"), "gap", "id")
    )
    hot_keys = HotKeys.find(deletions, "key", char_count)
    shared_keys = (
        deletions.groupBy("key", "gap")
        .agg(F.min("id").alias("target"), F.count("*").alias("cores"))
        .filter(F.col("cores") > 1)
    )
    substitutions = hot_keys.join(
        deletions, shared_keys, ["key", "gap"], ["id"]
    ).select("id", "target")
    exact_keys = candidates.select(
        _build_blocking_key(normalized_name).alias("key"), F.col("id").alias("shorter")
    )
    insertions = hot_keys.join(deletions, exact_keys, ["key"], ["id"]).select(
        F.greatest("id", "shorter"), F.least("id", "shorter")
    )
    matches = substitutions.union(insertions).filter(F.col("target") < F.col("id"))
    return matches.groupBy("id").agg(F.min("target").alias("target"))


def resolve_roots(pointers: DataFrame, workspace: Workspace) -> DataFrame:
    """Resolve each ``id``'s ``target`` to the root of its chain. The pointers must be acyclic.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of length n takes
    about log2(n) iterations. Only unresolved pointers are looked up.
    """
    active_count = F.count_if("moved")
    state, metrics = workspace.save_measured(
        pointers.withColumn("moved", F.lit(True)), moving=active_count
    )
    while metrics.get("moving"):
        active = state.filter("moved")
        previous_state = state
        next_hops = state.select(
            F.col("id").alias("target"), F.col("target").alias("next")
        )
        hot_keys = HotKeys.find(active, "target", metrics["moving"])
        advanced = hot_keys.join(active, next_hops, ["target"], ["id"], "left").select(
            "id", F.coalesce("next", "target"), F.col("next").isNotNull()
        )
        resolved = state.filter(~F.col("moved"))
        state, metrics = workspace.save_measured(
            resolved.union(advanced), moving=active_count
        )
        workspace.discard(previous_state)
    return state.drop("moved")
