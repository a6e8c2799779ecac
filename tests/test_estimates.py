"""Approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from namepulse.operators import sketches
from namepulse.plans import estimates
from tests.helpers import at, frame, mention, rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def mentions(large_dir):
    return pq.read_table(f"{large_dir}/mentions.parquet").to_pylist()


def test_heavy_hitters_within_error_bounds(spark, large_dir, mentions):
    exact_counts = Counter(row["entity"] for row in mentions)
    total = len(mentions)
    result = rows(estimates.approx_heavy_entities_stream(spark, large_dir))
    heavy_hitters = {
        entity for entity, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters <= {row[0] for row in result}
    for entity, estimate, reported_total in result:
        assert (
            exact_counts[entity]
            >= 0.001 * total
            >= abs(estimate - exact_counts[entity])
        )
        assert reported_total == total


def test_distinct_entity_counts_within_error_bounds(spark, large_dir, mentions):
    entities_by_period = defaultdict(list)
    for row in mentions:
        hour = row["fetched_at"].strftime("%Y-%m-%dT%H")
        for period in (("hour", hour), ("day", hour[:10]), ("all", "all")):
            entities_by_period[period].append(row["entity"])
    result = rows(estimates.approx_distinct_entities(spark, large_dir))
    assert [row[:2] for row in result] == sorted(entities_by_period)
    for grain, period, estimate, count in result:
        entities = entities_by_period[grain, period]
        assert count == len(entities) and estimate == pytest.approx(
            len(set(entities)), rel=0.05, abs=2
        )


def test_empty_string_counts_as_distinct_entity(spark):
    hourly_df = sketches.build_hourly_entity_sketches(
        frame(spark, "mentions", [mention("", at(0)), mention("", at(60))])
    )
    assert ("all", "all", 1, 2) in rows(sketches.estimate_distinct_entities(hourly_df))


def test_story_reach_within_error_bounds(spark, large_dir, mentions):
    stories_by_entity = defaultdict(list)
    for row in mentions:
        if row["story_id"] is not None:
            stories_by_entity[row["entity"], row["entity_type"]].append(row["story_id"])
    result = rows(estimates.approx_story_reach(spark, large_dir))
    assert [row[:2] for row in result] == sorted(stories_by_entity)
    for entity, entity_type, estimate, count in result:
        story_ids = stories_by_entity[entity, entity_type]
        assert count == len(story_ids) and estimate >= 1
        assert estimate == pytest.approx(len(set(story_ids)), rel=0.05, abs=2)


def test_emission_delay_quantiles_within_error_bounds(spark, large_dir):
    delays_by_day = defaultdict(list)
    for row in pq.read_table(f"{large_dir}/stored_counts.parquet").to_pylist():
        if row["window_end"] and row["emitted_at"]:
            delays_by_day[row["emitted_at"].date()].append(
                (row["emitted_at"] - row["window_end"]).total_seconds()
            )
    result = rows(estimates.approx_emission_delay(spark, large_dir))
    assert [row[0] for row in result] == sorted(delays_by_day)
    for day, record_count, *quantiles, max_delay in result:
        delays = sorted(delays_by_day[day])
        assert (record_count, max_delay) == (len(delays), delays[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_right(delays, quantile) / record_count >= probability - 0.01
            assert bisect_left(delays, quantile) / record_count <= probability + 0.01
