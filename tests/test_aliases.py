"""Test entity alias merging against a brute-force pairwise reference implementation."""

import random
from collections import defaultdict

import regex

from namepulse.operators.aliases import (
    Aliases,
    resolve_roots,
    merge_aliases,
    sum_by_canonical_entity,
)
from tests.helpers import frame, sort_rows, rows

MENTIONS_SCHEMA = "event_id string, entity string, entity_type string"
NAMES_SCHEMA = "entity string, entity_type string, events bigint"


def core_of(name):
    return regex.sub(r"[^\p{L}\p{N}]", "", regex.sub(r"['’]S\Z", "", name).lower())


def get_single_letter_deletions(name):
    return {
        (i, name[:i] + name[i + 1 :]) for i, char in enumerate(name) if char.isalpha()
    }


def are_aliases(left, right):
    shorter, longer = sorted(map(core_of, (left, right)), key=len)
    if shorter == longer:
        return bool(shorter)
    is_insertion = shorter in {
        variant for _, variant in get_single_letter_deletions(longer)
    }
    return len(shorter) >= 8 and (
        is_insertion
        or bool(
            get_single_letter_deletions(shorter) & get_single_letter_deletions(longer)
        )
    )


def reference_merge(mentions):
    events = defaultdict(set)
    for event_id, *entity_key in mentions:
        events[tuple(entity_key)].add(event_id)

    def find_most_frequent_alias(name, entity_type):
        aliases = (
            key for key in events if key[1] == entity_type and are_aliases(name, key[0])
        )
        return min(
            [(name, entity_type), *aliases], key=lambda key: (-len(events[key]), key)
        )

    parents = {key: find_most_frequent_alias(*key) for key in events}
    roots, merged = dict(parents), defaultdict(set)
    for key in events:
        while parents[roots[key]] != roots[key]:
            roots[key] = parents[roots[key]]
        merged[roots[key]] |= events[key]
    return sort_rows(
        (*key, len(events[key]), roots[key][0], len(merged[roots[key]]))
        for key in events
    )


def get_canonical_names(spark, workspace, event_counts):
    names_df = frame(
        spark,
        NAMES_SCHEMA,
        [(name, "ORG", count) for name, count in event_counts.items()],
    )
    return dict(rows(Aliases.find(names_df, workspace).names, "entity", "canonical"))


def test_merge_matches_pairwise_reference_on_similar_names(
    spark, workspace, any_skew, many_tasks
):
    rng = random.Random(5)
    stems = ("".join(rng.choices("aaabé𝔞1", k=rng.randint(3, 6))) for _ in range(260))
    names = [
        rng.choice(["Nord", "Nord-"]) + stem + rng.choice(["", "", "’S"])
        for stem in stems
    ]
    names += ["...", "!", "'S", "X" * 300, "X" * 299 + "y", "X" * 301]
    mentions = [
        (f"e{rng.randrange(40)}", name, rng.choice(["ORG", "ORG", "ORG", "GPE"]))
        for name in names
        for _ in range(rng.randint(1, 5))
    ]
    actual = rows(merge_aliases(frame(spark, MENTIONS_SCHEMA, mentions * 2), workspace))
    assert actual == reference_merge(mentions)
    assert 50 < sum(row[0] != row[3] for row in actual) < len(actual) - 50


def test_typo_matching_rules(spark, workspace):
    expected = {
        "Acme": (9, "Acme"),
        "Acme'S": (2, "Acme"),
        "A.C.M.E.": (1, "Acme"),
        "Acne": (1, "Acne"),
        # Fuzzy matching requires at least eight characters in both normalized names.
        "Fjordal": (9, "Fjordal"),
        "Fjordahl": (2, "Fjordahl"),
        "Fjordaal": (1, "Fjordahl"),
        # Digit edits never count as typos, but edits to an adjacent letter can.
        "Skyphone 11": (9, "Skyphone 11"),
        "Skyphone 12": (1, "Skyphone 12"),
        "Skyphone 1": (1, "Skyphone 1"),
        "Skyphone 1L": (1, "Skyphone 1"),
        # A rare variant matching two frequent names maps to one without merging the two.
        "Marlowe Bank": (5, "Marlowe Bank"),
        "Marlowe Tonk": (5, "Marlowe Tonk"),
        "Marlowe Tank": (1, "Marlowe Bank"),
        "&": (2, "&"),
        "-": (1, "-"),
    }
    event_counts = {name: count for name, (count, _) in expected.items()}
    actual = get_canonical_names(spark, workspace, event_counts)
    assert actual == {name: canonical for name, (_, canonical) in expected.items()}


def test_long_typo_chain_resolves_to_most_frequent_name(spark, workspace):
    event_counts = {"N" + "o" * length: length for length in range(8, 108)}
    assert set(get_canonical_names(spark, workspace, event_counts).values()) == {
        "N" + "o" * 107
    }


def test_resolve_roots_converges_in_logarithmic_iterations(
    spark, workspace, monkeypatch
):
    iterations, discard = [], workspace.discard
    monkeypatch.setattr(workspace, "discard", lambda df: iterations.append(discard(df)))
    roots_df = resolve_roots(
        spark.range(1, 1001).selectExpr("id", "id - 1 as target"), workspace
    )
    assert (
        rows(roots_df.groupBy("target").count()) == [(0, 1000)]
        and len(iterations) == 11
    )


def test_hot_deletion_key_avoids_pairwise_comparison(spark, workspace):
    event_counts = {f"Nordbank{chr(0x4E00 + i)}": 1 + (i == 77) for i in range(20_000)}
    assert set(get_canonical_names(spark, workspace, event_counts).values()) == {
        f"Nordbank{chr(0x4E4D)}"
    }


def test_apply_canonicalizes_aliases_and_preserves_unmatched_names(
    spark, workspace, any_skew
):
    names_df = frame(spark, NAMES_SCHEMA, [("Acme", "ORG", 2), ("Acme'S", "ORG", 1)])
    aliases = Aliases.find(names_df, workspace)
    unmatched = [("Acme'S", "GPE", 9), ("Zed", "ORG", 8), (None, None, 7)]
    counts_df = frame(
        spark, NAMES_SCHEMA, [("Acme'S", "ORG", n) for n in range(5)] + unmatched
    )
    assert rows(aliases.apply(counts_df)) == sort_rows(
        [("Acme", "ORG", n) for n in range(5)] + unmatched
    )


def test_sum_by_canonical_entity_preserves_total_count(spark, workspace):
    schema = "entity string, entity_type string, mention_count int"
    max_int = 2**31 - 1
    merged = [("Acme", "ORG", max_int)] * 2 + [
        ("Acme'S", "ORG", 3),
        (" acme", "ORG", 1),
    ]
    merged += [("Acme", "PRODUCT", 2), ("Acme'S", "PRODUCT", 2)]
    unmerged = [("Acme'S", "GPE", 5), ("Acme'S", None, 7), ("", "ORG", 1)]
    invalid = [(None, "ORG", 9), ("Acme.", "ORG", None)]
    assert rows(
        sum_by_canonical_entity(
            frame(spark, schema, merged + unmerged + invalid), workspace
        )
    ) == [
        ("", 1, 0, 0),
        ("Acme", 2 * max_int + 8, 6, 2),
        ("Acme'S", 12, 0, 0),
    ]
    assert rows(sum_by_canonical_entity(frame(spark, schema, []), workspace)) == []


def test_merge_aliases_handles_empty_input(spark, workspace):
    assert rows(merge_aliases(frame(spark, MENTIONS_SCHEMA, []), workspace)) == []


def test_review_flags_chains_and_frequent_variants_but_not_rare_typos(
    spark, workspace, any_skew
):
    expected = {
        "Marlowé Bank'S": (9, "none", False),
        "Marlow𝔞 Bank": (4, "one letter", False),
        "Marlowé Tank": (5, "one letter", True),
        "Marlowé Tonk": (1, "chain", True),
    }
    event_counts = {name: row[0] for name, row in expected.items()} | {
        "Marlowé Bank": 10,
        "&": 3,
    }
    mentions = [
        (f"e{i}", name, "ORG")
        for name, count in event_counts.items()
        for i in range(count)
    ]
    mentions.append(("e0", "Marlowé Bank", "GPE"))
    aliases = Aliases.of_mentions(
        frame(spark, MENTIONS_SCHEMA, mentions * 2), workspace
    )
    assert rows(aliases.review()) == sort_rows(
        (name, "ORG", count, "Marlowé Bank", 10, *review_fields)
        for name, (count, *review_fields) in expected.items()
    )
    assert rows(Aliases(aliases.names.limit(0)).review()) == []
