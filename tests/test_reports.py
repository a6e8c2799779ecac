"""Test batch reports on edge cases: ties, skewed keys, long time gaps, duplicates and nulls."""

import random
import re
from collections import Counter
from datetime import timedelta

import pytest

from namepulse.operators import trends, windows
from namepulse.plans import (
    counting,
    counting_sql,
    dashboard,
    dashboard_sql,
    stories,
    stories_sql,
    trends_sql,
)
from namepulse.plans import trends as trend_jobs
from namepulse.settings import Windowing
from tests.helpers import (
    assert_matches_sql,
    at,
    frame,
    mention,
    sort_rows,
    get_physical_plan,
    rows,
    write_tables,
)

EDGE_CASE_NAMES = ["", " ", "hot", "Éa", "Zed", "\uff5e", "\U0001f4c8"]
NAMES = ["Hot"] * 8 + EDGE_CASE_NAMES + [f"N{n}" for n in range(12)]


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory):
    rng = random.Random(5)

    def random_timestamp():
        return at(
            rng.choice([-61, -2, -1, 0, 1, 2, 59, 60, 1439, 1441, 5000]),
            rng.choice([0, 0, 1, 59.5]),
        )

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_entity_type():
        return rng.choice(["ORG", "ORG", "GPE", "ALL"])

    mentions = [
        (
            f"e{rng.randrange(80)}",
            maybe_null(rng.randrange(30)),
            random_timestamp(),
            rng.choice(NAMES),
            rng.choice(["ORG", "GPE"]),
            random_timestamp(),
        )
        for _ in range(700)
    ]
    counts = []
    for record_id in range(600):
        start = random_timestamp().replace(second=0, microsecond=0)
        end = start + timedelta(minutes=rng.choice([2, 2, 2, 5, 0, -2]))
        count = rng.choice([0, 1, 2, 3, 2**31 - 1])
        fields = (
            start,
            end,
            rng.choice(NAMES),
            random_entity_type(),
            count,
            random_timestamp(),
        )
        counts.append((record_id, *map(maybe_null, fields)))
    articles = [
        (
            f"e{n}",
            "s",
            random_timestamp(),
            rng.choice("hhH"),
            rng.choice([None, "", "b", "b", "b"]),
            rng.choice(["u", "u", "U", f"u{n % 9}"]),
            "c",
        )
        for n in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        mentions=mentions + mentions[:50],
        stored_counts=counts,
        articles=articles + articles[:30],
    )


REPORTS = [
    (counting.tumbling_window_counts, counting_sql.TUMBLING_COUNTS),
    (counting.watermark_delay_loss, counting_sql.LOSS_BY_DELAY),
    (trend_jobs.entity_totals, trends_sql.ENTITY_TOTALS),
    (trend_jobs.mention_rollup, trends_sql.MENTION_ROLLUP),
    (trend_jobs.trending_entities, trends_sql.TRENDING_ENTITIES),
    (trend_jobs.entity_bursts, trends_sql.ENTITY_BURSTS),
    (trend_jobs.trailing_hour_leaders, trends_sql.TRAILING_HOUR_TOP_ENTITIES),
    (trend_jobs.ambiguous_names, trends_sql.AMBIGUOUS_ENTITIES),
    (trend_jobs.repoll_inflation, trends_sql.REPOLL_INFLATION),
    (stories.dedup_articles, stories_sql.FIRST_EVENTS),
    (stories.story_revisions, stories_sql.STORY_REVISIONS),
    (stories.dedup_articles_stream, stories_sql.SESSION_STARTS),
    (dashboard.top_entities_dashboard, dashboard_sql.TOP_ENTITIES),
    (dashboard.daily_index_summary, dashboard_sql.DAY_SUMMARIES),
    (dashboard.compact_stored_counts, dashboard_sql.COMPACTED_COUNTS),
    (dashboard.corrected_entity_totals, dashboard_sql.CORRECTED_TOTALS),
    (dashboard.leader_timeline, dashboard_sql.TOP_ENTITY_TIMELINE),
    (dashboard.daily_leaders_by_type, dashboard_sql.DAILY_TOP_ENTITIES),
    (dashboard.missing_windows, dashboard_sql.MISSING_WINDOWS),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_report_matches_reference_sql(spark, many_tasks, awkward_tables, job, sql):
    assert assert_matches_sql(job(spark, awkward_tables), sql, awkward_tables) > 0


def test_window_includes_start_and_excludes_end(spark):
    mentions = frame(
        spark,
        "mentions",
        [mention("a", at(0)), mention("a", at(2)), mention("a", at(1, 59.9))],
    )
    assert rows(windows.count_by_window(mentions), "window_start", "mention_count") == [
        (at(-1), 1),
        (at(0), 2),
        (at(1), 2),
        (at(2), 1),
    ]


def test_windows_per_mention_equals_length_divided_by_slide(spark, data_dir):
    mentions = spark.read.parquet(f"{data_dir}/mentions.parquet")
    counts = windows.count_by_window(
        mentions, Windowing(timedelta(minutes=3), timedelta(seconds=30))
    )
    assert rows(counts.groupBy().sum("mention_count")) == [(6 * mentions.count(),)]
    plan = get_physical_plan(counts)
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "struct<fetched_at:timestamp,entity:string,entity_type:string>" in plan


def test_trailing_top_entities_match_brute_force_counts(spark):
    rng = random.Random(6)
    events = [(rng.choice(NAMES), rng.randrange(25)) for _ in range(150)]
    expected = []
    for end in range(1, 30):
        totals = Counter(name for name, minute in events if end - 4 <= minute < end)
        top_entities = sorted(totals.items(), key=lambda item: (-item[1], item[0]))[:3]
        expected += [
            (at(end), rank, *item) for rank, item in enumerate(top_entities, 1)
        ]
    mentions = frame(
        spark, "mentions", [mention(name, at(minute, 30)) for name, minute in events]
    )
    assert rows(
        windows.get_trailing_top_entities(mentions, timedelta(minutes=4), n=3)
    ) == sort_rows(expected)


def test_burst_must_strictly_exceed_baseline(spark):
    steady = [
        mention("steady", at(minute)) for minute in range(-60, 1) for _ in range(10)
    ]
    spikes = [mention("sudden", at(0))] * 10 + [mention("small", at(0))] * 9
    bursts = trends.detect_bursts(frame(spark, "mentions", steady + spikes))
    assert rows(bursts.filter(bursts.minute_start == at(0))) == [
        ("sudden", at(0), 10, 0.0, 0.0)
    ]


def test_rollup_partition_count_scales_with_input_size(spark):
    for num_rows in (4_000_000, 40_000_000):
        mentions = spark.range(num_rows).selectExpr(
            "string(id) as event_id",
            "string(id % 1000) as entity",
            "'ORG' as entity_type",
            "timestamp_seconds(id % 100000) as fetched_at",
        )
        plan = get_physical_plan(trends.compute_volume_rollup(mentions))
        partition_counts = re.findall(
            r"hashpartitioning\((?:entity|event_id)#\d+, (\d+)\)", plan
        )
        assert len(partition_counts) == 2 and all(
            num_rows / int(count) <= 250_000 for count in partition_counts
        )
