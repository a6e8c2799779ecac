"""Test stateful streaming jobs, restarting for each input batch and replaying the last batch."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest

from namepulse.operators.ranking import get_top_entities
from namepulse.schemas import TABLE_SCHEMAS
from namepulse.sources.daily import read_counts
from namepulse.sources.tables import read_batches
from namepulse.sources.versioned import VersionedTable
from namepulse.streaming import articles, indexing, leaders, names
from namepulse.streaming.runner import RunConfig, get_batch_reports, supervise
from tests.helpers import (
    StreamInputDir,
    RestartHarness,
    article,
    at,
    make_count_message,
    mention,
    message,
    sort_rows,
    rows,
)

MINUTES_PER_DAY = 24 * 60


def test_counts_are_partitioned_by_emission_date(spark, tmp_path):
    path = str(tmp_path / "table")
    job = RestartHarness(
        spark, tmp_path, "count_messages", partial(indexing.start_indexing, path=path)
    )
    # The second payload is synthetic and deliberately truncated.
    job.deliver(
        [
            make_count_message(1, "a", "28", start=at(-3), emitted=at(1)),
            message(2, '{"entity'),
        ]
    )
    job.deliver([message(3, {"entity": "a", "count": 2, "trigger_at": "junk"})])
    job.repeat_last_batch()
    stored_counts = read_counts(spark, path)
    assert rows(stored_counts, "record_id", "window_end", "day", "index_name") == [
        (1, at(-1), date(2024, 1, 1), "entity-counts-2024.01.01"),
        (3, None, None, None),
    ]
    assert rows(get_top_entities(stored_counts)) == [(1, "a", 30)]


@pytest.mark.parametrize(("limit", "printed"), [(None, 50), (7, 7)])
def test_echo_prints_records_that_would_be_stored(
    spark, tmp_path, capsys, limit, printed
):
    job = RestartHarness(
        spark, tmp_path, "count_messages", partial(indexing.start_echo, rows=limit)
    )
    job.deliver(
        [*(make_count_message(n, "a", n) for n in range(50)), message(99, None)]
    )
    lines = capsys.readouterr().out.splitlines()
    assert (
        len({json.loads(line)["mention_count"] for line in lines})
        == len(lines)
        == printed
    )


@pytest.mark.parametrize("spare", [0, 100])
def test_entity_enters_live_ranking_when_top_entity_total_decreases(
    spark, tmp_path, monkeypatch, spare
):
    monkeypatch.setattr(leaders, "SPARE_CONTENDERS", spare)
    ranking = VersionedTable(spark, str(tmp_path / "ranking"))
    job = RestartHarness(
        spark,
        tmp_path,
        "count_messages",
        partial(leaders.start_live_ranking, ranking=ranking, n=2),
    )
    job.deliver(
        [
            make_count_message(n, name, count)
            for n, (name, count) in enumerate(zip("abc", (9, 5, 3)))
        ]
    )
    assert rows(ranking.read()) == [(1, "a", 9), (2, "b", 5)]
    job.deliver([make_count_message(3, "a", -8)])
    job.repeat_last_batch()
    job.deliver([make_count_message(4, "c", 1)])
    assert rows(ranking.read()) == [(1, "b", 5), (2, "c", 4)]


def test_sliding_top_n_evicts_expired_counts(spark, tmp_path):
    def make_top_n():
        return leaders.SlidingTopN(spark, str(tmp_path / "moving"))

    job = RestartHarness(
        spark,
        tmp_path,
        "count_messages",
        lambda stream, run: make_top_n().start(stream, run),
    )
    emission_times = {"old": at(-90), "edge": at(30), "kept": at(30, 0.001)}
    job.deliver(
        [
            make_count_message(0, name, 5, emitted=time)
            for name, time in emission_times.items()
        ]
    )
    assert len(rows(make_top_n().ranking.read())) == 3
    job.deliver([make_count_message(1, "new", 1, emitted=at(MINUTES_PER_DAY + 30))])
    job.deliver(
        [
            make_count_message(2, "new", 1, emitted=at(500)),
            make_count_message(3, "old", 99, emitted=at(0)),
        ]
    )
    job.repeat_last_batch()
    assert rows(make_top_n().ranking.read()) == [
        (at(MINUTES_PER_DAY + 30), 1, "kept", 5),
        (at(MINUTES_PER_DAY + 30), 2, "new", 2),
    ]
    assert ("old",) not in rows(make_top_n().recent.read(), "entity")


def test_graph_does_not_double_count_redelivered_messages(spark, tmp_path):
    def make_graph():
        return indexing.CountGraph(spark, str(tmp_path / "graph"))

    job = RestartHarness(
        spark,
        tmp_path,
        "count_messages",
        lambda stream, run: make_graph().start(stream, run),
    )
    job.deliver(
        [make_count_message(1, "a", 5, arrived_at=at(9)), make_count_message(2, "b", 1)]
    )
    job.deliver(
        [
            make_count_message(3, "a", 7, arrived_at=at(8)),
            make_count_message(4, "b", 2),
            make_count_message(
                5, "a", 1, start=at(MINUTES_PER_DAY), arrived_at=at(MINUTES_PER_DAY)
            ),
            make_count_message(6, "c", "many"),
        ]
    )
    job.repeat_last_batch()
    assert rows(make_graph().name_degrees()) == [
        ("a", "ORG", 2, 6, at(0), at(MINUTES_PER_DAY)),
        ("b", "ORG", 1, 2, at(0), at(0)),
    ]
    assert rows(make_graph().names.read(), "entity") == [("a",), ("b",)]
    assert rows(make_graph().windows.read(), "window_start") == [
        (at(0),),
        (at(MINUTES_PER_DAY),),
    ]


def test_emits_one_ranking_per_window(spark, tmp_path):
    path = str(tmp_path / "leaders")
    job = RestartHarness(
        spark,
        tmp_path,
        "mentions",
        partial(leaders.start_window_leaders, path=path, n=2),
    )
    job.deliver([mention("c", at(0)), mention("b", at(0)), mention("a", at(0))])
    job.deliver([mention("c", at(1), "GPE"), mention("z", at(4))])
    job.repeat_last_batch()
    assert rows(
        read_batches(spark, path, leaders.WINDOW_TOP_N_SCHEMA).drop("window_end")
    ) == [
        (at(-1), 1, "a", 1),
        (at(-1), 2, "b", 1),
        (at(0), 1, "c", 2),
        (at(0), 2, "a", 1),
    ]


def test_heavy_hitters_meet_error_bound_with_bounded_state(spark, tmp_path):
    def make_sketch():
        return leaders.HeavyHitters(spark, str(tmp_path / "summary"), error=0.05)

    rng = random.Random(7)
    job = RestartHarness(
        spark,
        tmp_path,
        "mentions",
        lambda stream, run: make_sketch().start(stream, run),
    )
    exact_counts = Counter()
    for hot_entity in ("early", "middle", "late"):
        rare_entities = [f"rare {rng.randrange(150)}" for _ in range(600)]
        batch_entities = [hot_entity] * 350 + ["steady"] * 110 + rare_entities
        exact_counts.update(batch_entities)
        job.deliver([mention(name, at()) for name in batch_entities])
        assert make_sketch().summary.read().count() <= 40
    job.repeat_last_batch()
    heavy_hitters = rows(make_sketch().read())
    assert [name for name, _, _ in heavy_hitters] == [
        "early",
        "late",
        "middle",
        "steady",
    ]
    for name, estimate, total in heavy_hitters:
        assert (
            total == exact_counts.total()
            and 0 <= exact_counts[name] - estimate <= 0.025 * total
        )


def test_new_entity_is_emitted_once_on_first_arrival(spark, tmp_path):
    path = str(tmp_path / "announcements")
    job = RestartHarness(
        spark, tmp_path, "mentions", partial(names.start_announcing, path=path)
    )
    job.deliver(
        [
            mention("a", at(0), event_id="came later", arrived_at=at(9)),
            mention("a", at(5), event_id="y", arrived_at=at(8)),
            mention("a", at(5), event_id="x", arrived_at=at(8)),
        ]
    )
    job.deliver(
        [mention("a", at(-99), arrived_at=at(9000)), mention("a", at(9000), "GPE")]
    )
    job.repeat_last_batch()
    job.deliver([mention("a", at(9001), "GPE")])
    assert rows(read_batches(spark, path, names.ANNOUNCEMENTS_SCHEMA)) == [
        ("a", "GPE", "e", at(9000), at(9000)),
        ("a", "ORG", "x", at(5), at(8)),
    ]


def test_episode_continues_across_gap_of_exactly_two_minutes(spark, tmp_path):
    path = str(tmp_path / "episodes")
    job = RestartHarness(
        spark, tmp_path, "mentions", partial(names.start_episodes, path=path)
    )
    job.deliver([mention("a", at(0)), mention("a", at(2), "GPE"), mention("a", at(2))])
    job.deliver([mention("a", at(4)), mention("a", at(6, 1)), mention("b", at(6, 2))])
    query = job.deliver([mention("c", at(10, 1))])
    assert rows(spark.read.schema(names.EPISODES_SCHEMA).parquet(path)) == [
        ("a", at(0), at(4), 4),
        ("a", at(6, 1), at(6, 1), 1),
    ]
    assert get_batch_reports(query)[-1]["state_rows"] == 2


def test_repoll_deduplication_is_independent_of_batch_boundaries(spark, tmp_path):
    def make_deduplicator():
        return articles.RepollDeduplicator(spark, str(tmp_path / "filter"))

    rng = random.Random(8)
    events = sorted(
        (at(0, 30 * rng.randrange(60)), f"e{n:02d}", rng.choice("aaabc"))
        for n in range(60)
    )
    expected, last_seen = [], {}
    for time, event_id, url in events:
        if url not in last_seen or time - last_seen[url] > timedelta(minutes=2):
            expected.append((event_id,))
        last_seen[url] = time

    job = RestartHarness(
        spark,
        tmp_path,
        "articles",
        lambda stream, run: make_deduplicator().start(stream, run),
    )
    for start, end in ((0, 7), (7, 8), (8, 19), (19, 30)):
        job.deliver(
            [
                article(e, "h", time=t, url=u)
                for t, e, u in events
                if at(start) <= t < at(end)
            ]
            * 2
        )
    job.deliver([article("last", "h", time=at(99), url="z")])
    job.repeat_last_batch()
    deduplicated = read_batches(
        spark, make_deduplicator().output, TABLE_SCHEMAS["articles"]
    )
    assert rows(deduplicated, "event_id") == sorted([*expected, ("last",)])
    assert rows(make_deduplicator().memory.read(), "url") == [("z",)]


def test_story_keeps_latest_text_regardless_of_arrival_order(spark, tmp_path):
    def make_story_table():
        return articles.StoryTable(spark, str(tmp_path / "stories"))

    job = RestartHarness(
        spark,
        tmp_path,
        "articles",
        lambda stream, run: make_story_table().start(stream, run),
    )
    job.deliver([article("b", "first", "body", at(5)), article("x", "other", url="v")])
    job.deliver(
        [
            article("c", "newest", None, at(MINUTES_PER_DAY)),
            article("a", "tied", "lost", at(MINUTES_PER_DAY)),
        ]
    )
    job.deliver([article("z", "late", "old", at(-MINUTES_PER_DAY))] * 2)
    job.repeat_last_batch()
    assert rows(make_story_table().read()) == [
        (
            "u",
            at(-MINUTES_PER_DAY),
            at(MINUTES_PER_DAY),
            5,
            "c",
            "newest",
            None,
            "general",
        ),
        ("v", at(0), at(0), 1, "x", "other", None, "general"),
    ]


def test_small_upsert_into_large_story_table_writes_only_changed_rows(spark, tmp_path):
    stories = articles.StoryTable(spark, str(tmp_path / "stories"))
    job = RestartHarness(spark, tmp_path, "articles", stories.start)
    job.deliver([article("e", "h", url=str(n)) for n in range(5000)])
    job.deliver([article("f", "new", url="7")])
    assert rows(stories.table.segments.read().groupBy("segment").count()) == [
        (1, 5000),
        (2, 1),
    ]
    assert rows(stories.read().filter("deliveries = 2"), "url", "headline") == [
        ("7", "new")
    ]


def test_responses_match_regardless_of_which_stream_arrives_first(spark, tmp_path):
    events = StreamInputDir(spark, tmp_path / "events", "articles")
    responses = StreamInputDir(spark, tmp_path / "answers", "model_outputs")
    path = str(tmp_path / "matches")

    def restart_with_batch(new_events, new_responses):
        events.put(new_events)
        responses.put(new_responses)
        run_config = RunConfig(str(tmp_path / "checkpoint"), drain=True)
        query = articles.start_matching_answers(
            events.stream, responses.stream, path, run_config
        )
        supervise(query)
        return query

    boundary_response = ("a", at(2), [{"span_text": None, "label": None}], None)
    restart_with_batch(
        [article("a", "h")], [("b", at(1), None, None), ("a", at(0), None, "timeout")]
    )
    restart_with_batch(
        [article("a", "h"), article("b", "h", time=at(1))],
        [
            boundary_response,
            boundary_response,
            ("a", at(2, 0.001), [], None),
            ("b", at(1), [], None),
        ],
    )
    query = restart_with_batch(
        [article("y", "h", time=at(60))], [("z", at(60), [], None)]
    )
    matches = spark.read.schema(articles.MATCHED_RESPONSES_SCHEMA).parquet(path)
    assert rows(matches.drop("url", "fetched_at")) == [("a", at(2), 1), ("b", at(1), 0)]
    # Only y and z remain in state: one deduplication row each, plus join state for y in one
    # time bucket and z in two.
    assert get_batch_reports(query)[-1]["state_rows"] == 5


def _match_single_batch(spark, base_dir, new_events, new_responses):
    """Join a single input batch and return the matched rows and the resulting state row count."""
    events = StreamInputDir(spark, base_dir / "events", "articles")
    responses = StreamInputDir(spark, base_dir / "answers", "model_outputs")
    events.put(new_events)
    responses.put(new_responses)
    path = str(base_dir / "matches")
    run_config = RunConfig(str(base_dir / "checkpoint"), drain=True)
    query = articles.start_matching_answers(
        events.stream, responses.stream, path, run_config
    )
    supervise(query)
    matches = spark.read.schema(articles.MATCHED_RESPONSES_SCHEMA).parquet(path)
    return rows(matches), get_batch_reports(query)[0]["state_rows"]


def test_join_state_replicates_only_a_fraction_of_responses(spark, tmp_path):
    events = [article(f"e{n}", "h", time=at(n)) for n in range(100)]
    responses = [(f"e{n}", at(n, 5), [], None) for n in range(100)]
    matches, num_state_rows = _match_single_batch(spark, tmp_path, events, responses)
    assert len(matches) == 100
    # Each row is stored in both deduplication and join state, and a fifth of the responses
    # are replicated to a second time bucket.
    assert num_state_rows == 200 + 200 + 20


def test_responses_match_across_time_boundaries_with_nulls_and_duplicate_ids(
    spark, tmp_path
):
    max_lag = timedelta(minutes=2)
    epsilon = timedelta(microseconds=1)
    times = [
        at(minute) - offset
        for minute in range(-3, 27)
        for offset in (timedelta(0), epsilon)
    ]
    events = [(f"e{n % 40}", time, "u") for n, time in enumerate(times)]
    events += [(None, at(), "u"), ("e6", at(), None), ("e6", None, "u"), ("", at(), "")]
    responses = [
        (event_id, time + lag)
        for event_id, time, _ in events
        for lag in (-epsilon, timedelta(0), max_lag / 2, max_lag, max_lag + epsilon)
        if time
    ]
    responses.append(("e6", None))
    matches, _ = _match_single_batch(
        spark,
        tmp_path,
        [article(event_id, None, time=time, url=url) for event_id, time, url in events]
        * 2,
        [(event_id, time, None, None) for event_id, time in responses] * 2,
    )
    expected = {
        (event_id, tagged_at, 0, url, fetched_at)
        for event_id, fetched_at, url in events
        for response_event_id, tagged_at in responses
        if None not in (event_id, fetched_at, tagged_at)
        and event_id == response_event_id
        and fetched_at <= tagged_at <= fetched_at + max_lag
    }
    assert matches == sort_rows(expected)
