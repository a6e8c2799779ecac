import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from namepulse.llm import hamming
from namepulse.llm.paragraph_sketch import compare_fingerprints, compare_versions
from namepulse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    to_multiset,
    find_connected_components,
    find_near_duplicate_components,
    rank_of,
    reference_simhash,
    untouched,
    with_conflicting_columns,
    split_words,
)


def digests(text):
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    return {
        (xxhash.xxh64_intdigest(line.encode(), 42) + occurrence + 2**63) % 2**64 - 2**63
        for line, count in line_counts.items()
        for occurrence in range(count)
    }


def test_sketch_decoding_recovers_exact_paragraph_diff(spark, odd_rows):
    texts = [row[1] for row in odd_rows]
    long_text = max(filter(None, texts), key=len)
    pairs = [
        *zip(texts, texts[1:]),
        *zip(texts, texts),
        (long_text, long_text.replace("\n", "\nnew\n", 2)),
    ]
    pairs_df = with_conflicting_columns(
        spark.createDataFrame(pairs, "text string, new string")
    )
    compared_df = compare_versions(pairs_df, "text", ["new"]).withColumn(
        "theirs", F.col("new_difference.fingerprint")
    )
    actual = compare_fingerprints(compared_df, "fingerprint", "theirs").collect()
    assert (
        len(actual) == len(pairs) and len({len(row.fingerprint) for row in actual}) == 1
    )
    for row in actual:
        old = digests(row.text)
        new = digests(row.new)
        difference = row.new_difference
        assert (difference.removed, difference.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert difference.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.theirs) == (old == new) and untouched(row)
        assert row.difference.likeness == (
            difference.likeness if difference.cells == 24 else None
        )
    assert (
        actual[-1].new_difference.cells
        == 24
        < max(row.new_difference.cells for row in actual)
    )
    assert compare_versions(pairs_df.limit(0), "text", ["new"]).count() == 0


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.cumsum(np.random.default_rng(0).random((50, 3, 5)) ** 4, axis=2)
    valid = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for row, thresholds in zip(costs, hamming.allocate_thresholds(costs, 3)):
        assert tuple(thresholds) == min(
            valid, key=lambda t: row[range(3), np.add(t, 1)].sum()
        )


def test_correlated_bits_are_assigned_to_same_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, [17, 40, 63]] = bits[:, [2]]
    partitions = hamming.partition_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert any({2, 17, 40, 63} <= set(partition) for partition in partitions)


@pytest.mark.parametrize(
    ("distance", "parts", "tile"),
    [(3, None, 8192), (3, 2, 40), (5, 4, 40), (1, None, 8192)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, parts, tile
):
    monkeypatch.setattr(hamming, "TILE_ENTRIES", tile)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(900):
        base, bits = (
            (fingerprints[0], range(14))
            if rng.random() < 0.4
            else (rng.choice(fingerprints), range(64))
        )
        fingerprints.append(
            base
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, distance + 2)))
        )
    fingerprints = sorted({(value + 2**63) % 2**64 - 2**63 for value in fingerprints})
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = hamming.find_near_duplicate_edges(
        df, len(fingerprints), distance, parts
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == find_near_duplicate_components(fingerprints, distance)


def test_near_duplicate_groups_match_brute_force_on_edge_cases(
    spark, odd_docs, odd_rows, any_skew
):
    long_text = max((row[1] or "" for row in odd_rows), key=len)[:20_000]
    variants = [
        (900 + i, long_text.upper()[:1] + long_text[1:] + " x" * i, "en", "s", 0)
        for i in range(4)
    ]
    rows = odd_rows + variants + [(950, None, "en", "s", None)] * 3
    docs = with_conflicting_columns(spark.createDataFrame(rows, odd_docs.schema))
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = find_near_duplicate_components(fingerprints)
    canonical_ids = {
        root: min(
            (r[0] for r, fp in zip(rows, fingerprints) if components[fp] == root),
            key=rank_of,
        )
        for root in components.values()
    }
    actual = near_duplicate_groups(docs).collect()
    assert to_multiset(
        (r.doc_id, r.simhash % 2**64, r.component_id) for r in actual
    ) == to_multiset(
        (row[0], fp, canonical_ids[components[fp]])
        for row, fp in zip(rows, fingerprints)
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        canonical_ids.values()
    )
    assert all(untouched(row) for row in deduplicated)


def test_drop_near_duplicates_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
