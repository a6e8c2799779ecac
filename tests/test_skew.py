import random

import pytest
from pyspark.sql import functions as F

from namepulse.operators import skew
from namepulse.operators.ordered import RangePartitionedRows
from namepulse.operators.ranking import (
    get_top_rows,
    get_top_rows_per_group,
    with_exact_rank,
)
from tests.helpers import at, frame, sort_rows, get_physical_plan, rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, any_skew, how):
    facts = frame(
        spark,
        "key string, n int",
        [("hot", n) for n in range(30)] + [("a", 1), ("b", 2), (None, 3)],
    )
    lookup = frame(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4)],
    )
    joined = skew.HotKeys.find(facts, "key").join(facts, lookup, ["key"], ["n"], how)
    assert rows(joined) == rows(facts.join(lookup, "key", how))


def test_salting_distributes_hot_key_across_partitions(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    facts = spark.range(3000).select(
        F.when(F.col("id") < 2900, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    lookup = spark.range(3000).toDF("key").hint("merge")
    hot_keys = skew.HotKeys.find(facts, "key")
    assert len(hot_keys.hashes) == 1
    joined = hot_keys.join(facts, lookup, ["key"], ["id"])
    partition_sizes = rows(joined.groupBy(F.spark_partition_id()).count())
    assert sum(count for _, count in partition_sizes) == 3000
    assert max(count for _, count in partition_sizes) < 1000


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_running_aggregates_match_sequential_scan(spark, workspace, many_tasks, keys):
    rng = random.Random(3)
    records = [
        (
            rng.choice("abbbbbbc"),
            at(rng.choice([0, 0, 0, 1, 9])),
            n,
            rng.choice([None, *range(9)]),
        )
        for n in range(120)
    ]
    df = frame(spark, "key string, time timestamp, n int, value int", records)
    result = (
        RangePartitionedRows.of(df, workspace, ["time", "n"], keys)
        .with_earlier_max("largest", F.col("value"))
        .with_earlier_sum("sum", F.col("value"))
        .with_previous("previous", "value")
    )
    assert max(count for _, count in rows(result.rows.groupBy("_slice").count())) < 30

    expected = []
    sorted_records = sorted(records, key=lambda row: row[1:3])
    for i, row in enumerate(sorted_records):
        preceding = [
            other[3] for other in sorted_records[:i] if not keys or other[0] == row[0]
        ]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                row[2],
                max(non_null, default=None),
                sum(non_null),
                ([None] + preceding)[-1],
            )
        )
    assert rows(result.rows, "n", "largest", "sum", "previous") == sorted(expected)


def test_deduplicates_within_batches_without_shuffle(spark):
    df = frame(
        spark, "key string, time timestamp", [("a", at()), (None, None)] * 50
    ).coalesce(1)
    deduplicated = skew.deduplicate_within_batches(df)
    assert rows(deduplicated) == [(None, None), ("a", at())]
    assert "Exchange" not in get_physical_plan(deduplicated)


def test_ties_are_broken_by_entity_code_point_order(spark):
    names = ["b", "B", "", "é", "\U0001f4c8", "～"]
    df = frame(
        spark, "entity string, total int", [(name, 1) for name in names] + [("z", 2)]
    )
    assert [row[1] for row in rows(get_top_rows(df, "total", 6))] == [
        "z",
        *sorted(names)[:5],
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    counts = spark.read.parquet(f"{data_dir}/stored_counts.parquet")
    assert "TakeOrderedAndProject" in get_physical_plan(
        get_top_rows(counts, "mention_count")
    )
    plan = get_physical_plan(
        get_top_rows_per_group(counts, ["entity_type"], "mention_count")
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_exact_ranks_match_full_sort(spark):
    rng = random.Random(4)
    records = [
        (group, f"name {n}", rng.randint(-2, 6)) for group in "ab" for n in range(50)
    ]
    totals = frame(spark, "g string, entity string, total int", records)
    ranked = with_exact_rank(
        totals.filter("entity like '%7'"), totals, "total", "rank", ["g"]
    )
    sorted_records = sorted(records, key=lambda row: (row[0], -row[2], row[1]))
    assert rows(ranked) == sort_rows(
        (*row, i % 50 + 1)
        for i, row in enumerate(sorted_records)
        if row[1].endswith("7")
    )
