import random
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from namepulse.llm import jobs, mixing
from namepulse.llm.mixing import MixPlan, allocate_budget
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    to_multiset,
    generate_text,
    untouched,
    with_conflicting_columns,
    split_words,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_excess_budget_from_capped_sources_is_redistributed():
    assert allocate_budget([1, 9, 90], [5, 2, 1], Fraction(100), 3) == [3, 27, 70]
    assert allocate_budget([50, 0, 50], [3, 2, 1], Fraction(100), 3) == [75, 0, 25]
    assert allocate_budget([10, 90], [1, 0], Fraction(100), 3) == [30, 0]


def reference_schedule(targets, block_words):
    """Map each slot to the source whose share of [0, 1) contains its van der Corput point."""
    upper_bounds = [cumulative / sum(targets) for cumulative in accumulate(targets)]
    reversed_bits = (
        f"{slot:b}"[::-1] for slot in range(round(sum(targets) / block_words))
    )
    return [
        bisect_right(upper_bounds, Fraction(int(bits, 2), 2 ** len(bits)))
        for bits in reversed_bits
    ]


def reference_targets(sizes, weights):
    """Cap each source at three epochs, redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[i] for i in capped)
        scale = Fraction(
            remaining_budget, sum(w for i, w in enumerate(weights) if i not in capped)
        )
        over_cap = {
            i for i, weight in enumerate(weights) if scale * weight > 3 * sizes[i]
        }
        if over_cap <= capped:
            return [
                min(scale * weight, Fraction(3 * size))
                for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def assert_source_contributions_match_draws(report, rows, block_words=None):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    targets = reference_targets([sizes[name] for name in names], weights)
    block_words = block_words or sizes.total() // (512 * sum(map(bool, targets)))
    block_counts = Counter(names[i] for i in reference_schedule(targets, block_words))
    assert to_multiset(row[:2] for row in report) == to_multiset(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in report:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size and row.source_size == sizes[row.source]
        assert row.target == float(targets[names.index(row.source)])
    assert sampled_words == {
        name: min(block_counts[name] * block_words, 3 * sizes[name]) for name in names
    }
    assert all(
        abs(sampled_words[name] - target) < 4 * block_words
        for name, target in zip(names, targets)
    )
    return sampled_words


def test_source_mix_job_matches_reference_schedule(spark, data_dir):
    rows = jobs.load(spark, data_dir, "documents").collect()
    assert_source_contributions_match_draws(
        jobs.source_mix(spark, data_dir).collect(), rows
    )


def test_output_matches_scheduled_blocks_on_edge_cases(odd_docs, odd_rows):
    docs = with_conflicting_columns(odd_docs)
    mix = MixPlan.plan(docs, jobs.repeating_weights, block_words=100)
    sampled_words = assert_source_contributions_match_draws(
        mix.report().collect(), odd_rows, 100
    )
    output_words = Counter()
    for row in mix.apply(docs).collect():
        output_words[row.source] += len(split_words(row.text))
        assert untouched(row) and any(
            row.text in (input_row[1] or "") for input_row in odd_rows
        )
    assert output_words == sampled_words


def test_schedule_follows_van_der_corput_sequence_and_is_deterministic(
    spark, many_tasks
):
    rng = random.Random(3)
    rows = [
        (i, generate_text(rng, rng.randint(1, 60)), "aabc"[i % 4]) for i in range(400)
    ]
    docs = spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA)
    weights = {"a": 1, "b": 5, "c": 2}
    mix = MixPlan.plan(docs, weights, block_words=32)
    blocks = defaultdict(list)
    for piece in mix.pieces.collect():
        blocks[piece.slot].append(piece)
    total_words = sum(len(split_words(row[1])) for row in rows)
    schedule = reference_schedule([Fraction(total_words * w, 8) for w in (1, 5, 2)], 32)
    block_counts = Counter()
    assert len(blocks) == len(schedule)
    for slot, source in enumerate(schedule):
        assert {(p.source_no, p.block) for p in blocks[slot]} == {
            (source, block_counts[source])
        }
        assert sum(piece.n_words for piece in blocks[slot]) == 32
        block_counts[source] += 1
        assert abs(block_counts[source] - (slot + 1) * (1, 5, 2)[source] / 8) < 4
    repartitioned_mix = MixPlan.plan(docs.repartition(5), weights, block_words=32)
    assert to_multiset(repartitioned_mix.report().collect()) == to_multiset(
        mix.report().collect()
    )


def test_every_prefix_approximates_source_weights_with_long_documents(
    spark, many_tasks
):
    rng = random.Random(4)
    texts = {source: f" {generate_text(rng, 20_000)}\n" for source in "ab"}
    docs = spark.createDataFrame(
        [(1, texts["a"], "a"), (2, texts["b"], "b")], SOURCE_DOCUMENTS_SCHEMA
    )
    pieces = MixPlan.plan(docs, {"a": 1, "b": 1}, block_words=100).apply(docs).collect()
    word_counts = Counter()
    for piece in pieces:
        assert piece.position == word_counts.total()
        word_counts[piece.source] += len(split_words(piece.text))
        assert abs(word_counts["a"] - word_counts["b"]) <= 100
    assert texts == {s: "".join(p.text for p in pieces if p.source == s) for s in "ab"}


def test_large_schedule_is_not_broadcast(spark):
    schema = "source_no long, first_point long, stop_point long"
    schedule_df = mixing._build_schedule(
        spark.createDataFrame([(0, 0, 2**34)], schema), 10**10
    )
    blocks_df = spark.range(10**10).selectExpr(
        "id % 2 as source_no", "id as block", "0 as offset"
    )
    plan = get_physical_plan(
        mixing._assign_blocks_to_slots(schedule_df, blocks_df, 2048)
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_plan_handles_empty_input_and_rejects_too_many_sources(
    no_docs, odd_docs, monkeypatch
):
    mix = MixPlan.plan(no_docs, {})
    assert mix.report().count() == mix.apply(no_docs).count() == 0
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        MixPlan.plan(odd_docs, {})
