import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namepulse.llm import suffix_dedup
from namepulse.llm.suffix_dedup import remove_duplicate_substrings
from namepulse.llm.suffix_sort import Suffixes
from tests.llm.corpus import (
    to_multiset,
    mark_duplicate_bytes,
    untouched,
    with_conflicting_columns,
)

TEXTS_SCHEMA = "doc_id long, text string"


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 9, b"\0", b"\xff", b"b"]), max_size=90
    ),
    st.integers(8, 60),
)
def test_deep_shallow_sort_matches_naive_sort(parts, depth):
    text = b"".join(parts) + b"a" * (depth + 1)
    starts = np.arange(len(text) - depth + 1)
    sizes = np.array([len(starts) // 2, len(starts) - len(starts) // 2])
    order, tied = Suffixes(np.frombuffer(text, np.uint8), depth).sort(starts, sizes)
    keys = [(start >= sizes[0], text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(tied) == [False] + [prev == curr for prev, curr in zip(keys, keys[1:])]


def expected(rows, min_length):
    for row, (text, duplicate_mask) in zip(
        rows, mark_duplicate_bytes(rows, min_length)
    ):
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        deduplicated = bytes(
            byte for byte, drop in zip(text, duplicate_mask) if not drop
        )
        yield row[0], len(text), sum(duplicate_mask), spans, deduplicated


def found(rows):
    return to_multiset(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in rows
    )


def test_dedup_matches_brute_force_on_edge_cases(odd_docs, odd_rows):
    rows = remove_duplicate_substrings(with_conflicting_columns(odd_docs)).collect()
    assert found(rows) == to_multiset(expected(odd_rows, 50))
    assert all(untouched(row, "spans", "kept") for row in rows)


@pytest.mark.parametrize(("length", "hot_uses"), [(50, 2), (11, 10**6)])
def test_small_alphabet_dedup_matches_brute_force_with_and_without_hot_anchors(
    spark, monkeypatch, length, hot_uses
):
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR_USES", hot_uses)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(suffix_dedup, "_SHUFFLE_PARTS_PER_BLOCK", 1)
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abé", k=rng.randint(1, 45))) for _ in range(14)
    ] + ["a" * 90]
    rows = [
        (rng.randrange(150), "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for _ in range(200)
    ]
    result = remove_duplicate_substrings(
        spark.createDataFrame(rows, TEXTS_SCHEMA), length
    ).collect()
    assert found(result) == to_multiset(expected(rows, length))


def test_dedup_respects_document_and_character_boundaries(spark):
    rows = [
        (1, "abcdefgh"),
        (2, "ijklmnop"),
        (3, "efghijkl"),
        (4, "é1234567ä"),
        (5, "x©1234567öy"),
    ]
    result_df = remove_duplicate_substrings(
        spark.createDataFrame(rows, TEXTS_SCHEMA), 8, whole_characters=True
    )
    assert {r.doc_id: r.kept.decode() for r in result_df.collect()} == dict(rows) | {
        5: "xy"
    }


def test_dedup_shuffles_texts_once_and_handles_empty_input(odd_docs, no_docs):
    result_df = remove_duplicate_substrings(odd_docs)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 2 and "hashpartitioning" not in plan
    assert remove_duplicate_substrings(no_docs).count() == 0


def test_map_reduce_task_pairs_scale_linearly_with_block_count():
    assert suffix_dedup.task_count(100, at_least=8) == 100
    for blocks in (10**3, 10**5, 10**7):
        assert (
            200 * blocks
            < suffix_dedup.task_count(blocks, at_least=8) ** 2
            <= 256 * blocks
        )
