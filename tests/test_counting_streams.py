import json
import random
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from namepulse.models import capitalized_runs, spacy_model
from namepulse.operators.count_messages import decode_counts
from namepulse.operators.dictionary import Dictionary
from namepulse.operators.recognizer import ModelExtractor
from namepulse.operators.windows import measure_late_data_loss
from namepulse.plans import counting as counting_jobs
from namepulse.plans import counting_sql
from namepulse.schemas import COUNT_FIELDS, WINDOW_COUNTS_SCHEMA
from namepulse.settings import COUNTS_TOPIC, RUNNING_COUNTS_TOPIC, Windowing
from namepulse.sources.topics import FolderBroker
from namepulse.sources.versioned import VersionedTable
from namepulse.streaming import counting, replay, running
from namepulse.streaming.replay import ReplaySource, create_replay_config, feed_batches
from namepulse.streaming.runner import SettingsMismatchError, get_batch_reports
from tests.helpers import (
    RestartHarness,
    make_article_message,
    assert_matches_sql,
    at,
    frame,
    mention,
    message,
    sort_rows,
    rows,
)


@pytest.fixture
def dictionary(spark, workspace):
    return Dictionary(
        frame(spark, "gazetteer", [("Acme", "ORG"), ("Jordan", "GPE")]), workspace
    )


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


def published(broker):
    return rows(
        decode_counts(broker.read(COUNTS_TOPIC)),
        "window_start",
        "entity",
        "mention_count",
    )


def stored(spark, path):
    counts_df = spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(str(path))
    return rows(counts_df, "window_start", "entity", "mention_count")


def test_window_is_published_once_when_a_mention_advances_the_watermark(
    spark, tmp_path, dictionary, broker
):
    job = RestartHarness(
        spark,
        tmp_path,
        "article_messages",
        partial(counting.start_counting, extractor=dictionary, broker=broker),
    )
    redelivered = [make_article_message(n, "Acme buys ACME", at(0, 10)) for n in (1, 2)]
    # The third payload is synthetic and intentionally malformed.
    job.deliver(
        [*redelivered, message(3, b"{bad"), make_article_message(4, "no names", at(30))]
    )
    assert published(broker) == []

    job.deliver(
        [
            make_article_message(5, None, at(1), body="acme"),
            make_article_message(6, "Jordan", at(4)),
        ]
    )
    closed_windows = [(at(-1), "Acme", 2), (at(0), "Acme", 3)]
    assert published(broker) == closed_windows

    job.repeat_last_batch()
    assert published(broker) == closed_windows

    query = job.deliver([make_article_message(7, "Jordan", at(20))])
    assert published(broker) == [
        *closed_windows,
        (at(1), "Acme", 1),
        (at(3), "Jordan", 1),
        (at(4), "Jordan", 1),
    ]
    assert get_batch_reports(query)[-1]["state_rows"] == 2
    assert (
        tuple(json.loads(rows(broker.read(COUNTS_TOPIC), "payload")[0][0]))
        == COUNT_FIELDS
    )


def test_stream_supports_dictionary_above_broadcast_threshold(
    spark, tmp_path, workspace, broker
):
    extractor = Dictionary(
        frame(spark, "gazetteer", [("Acme", "ORG")]), workspace, broadcast_bytes=0
    )
    job = RestartHarness(
        spark,
        tmp_path,
        "article_messages",
        partial(counting.start_counting, extractor=extractor, broker=broker),
    )
    job.deliver(
        [
            make_article_message(1, "Acme, Acme", at(0)),
            make_article_message(2, "Acme", at(9)),
        ]
    )
    assert published(broker) == [(at(-1), "Acme", 1), (at(0), "Acme", 1)]


def test_stream_skips_bad_text_but_fails_on_missing_model(spark, tmp_path, broker):
    def make_job(model_loader, job_dir):
        extractor = ModelExtractor(model_loader)
        return RestartHarness(
            spark,
            job_dir,
            "article_messages",
            partial(counting.start_counting, extractor=extractor, broker=broker),
        )

    headlines = [
        ("Ada Lund met Ada Lund", at(0)),
        ("Ada Lund \\", at(0)),
        ("Nord Bank", at(3)),
    ]
    messages = [
        make_article_message(n, *headline) for n, headline in enumerate(headlines)
    ]
    query = make_job(capitalized_runs, tmp_path / "working").deliver(messages)
    assert published(broker) == [(at(-1), "Ada Lund", 1)]
    assert get_batch_reports(query)[0]["failed_texts"] == 1
    with pytest.raises(StreamingQueryException, match="no_such_model"):
        make_job(spacy_model("no_such_model"), tmp_path / "broken").deliver(messages)


def test_late_rows_are_dropped_only_from_closed_windows(spark, workspace):
    arrivals = [
        (0, "a", at(0, 10)),
        (0, "a", at(1)),
        (0, "b", at(5)),
        (1, "b", at(5, 10)),
        (1, "lag", at(0, 20)),
        (2, "late", at(0, 30)),
        (2, "half", at(2, 30)),
        (2, "ok", at(3, 30)),
        (10, "z", at(8)),
    ]
    arrivals_df = frame(
        spark, "delivery int, entity string, fetched_at timestamp", arrivals
    )
    source = ReplaySource(
        arrivals_df.selectExpr("*", "'ORG' as entity_type"), workspace.path("input")
    )
    path = workspace.path("counts")
    query = counting.start_counting_mentions(
        source.stream, path, create_replay_config(workspace)
    )
    reports = feed_batches(query, source)
    assert stored(spark, path) == [
        (at(-1), "a", 1),
        (at(-1), "lag", 1),
        (at(0), "a", 2),
        (at(0), "lag", 1),
        (at(1), "a", 1),
        (at(2), "half", 1),
        (at(2), "ok", 1),
        (at(3), "ok", 1),
        (at(4), "b", 2),
    ]
    assert [report["dropped_as_late"] for report in reports] == [0, 0, 3, 0, 0]
    assert rows(measure_late_data_loss(arrivals_df)) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 2, 3),
        (10, 0, 0),
    ]


def test_restarts_with_open_windows_match_uninterrupted_counts(spark, tmp_path):
    rng = random.Random(2)
    mentions = sorted((at(0, rng.randrange(600)), rng.choice("abc")) for _ in range(90))
    path = str(tmp_path / "counts")
    job = RestartHarness(
        spark,
        tmp_path,
        "mentions",
        partial(counting.start_counting_mentions, path=path),
    )
    reports_per_run = [
        get_batch_reports(
            job.deliver(
                [
                    mention(entity, event_time)
                    for event_time, entity in mentions[start : start + 30]
                ]
            )
        )
        for start in (0, 30, 60)
    ]
    assert [
        sum(report["input_rows"] for report in reports) for reports in reports_per_run
    ] == [30, 30, 30]
    assert get_batch_reports(job.deliver()) == []

    expected = Counter(
        (event_time.replace(second=0) - timedelta(minutes=offset), entity)
        for event_time, entity in mentions
        for offset in (0, 1)
    )
    max_window_start = mentions[-1][0] - timedelta(minutes=4)
    assert stored(spark, path) == sort_rows(
        (*key, n) for key, n in expected.items() if key[0] <= max_window_start
    )


def test_changed_window_config_is_rejected_and_checkpoint_is_preserved(spark, tmp_path):
    path = str(tmp_path / "counts")
    job = RestartHarness(
        spark,
        tmp_path,
        "mentions",
        partial(counting.start_counting_mentions, path=path),
    )
    job.deliver([mention("a", at(0))])
    with pytest.raises(SettingsMismatchError):
        counting.start_counting_mentions(
            job.inbox.stream, path, job.run, Windowing(timedelta(minutes=5))
        )
    job.deliver([mention("b", at(9))])
    assert stored(spark, path) == [(at(-1), "a", 1), (at(0), "a", 1)]


def test_redelivered_event_is_deduplicated_across_batches(spark, tmp_path):
    path = str(tmp_path / "counts")
    job = RestartHarness(
        spark,
        tmp_path,
        "mentions",
        partial(counting.start_counting_mentions, path=path, once_per="event_id"),
    )
    event = mention("a", at(0, 30), event_id="first")
    job.deliver([event, event])
    job.deliver([event, mention("a", at(0, 30), event_id="repoll")])
    query = job.deliver([mention("z", at(4))])
    assert stored(spark, path) == [(at(-1), "a", 2), (at(0), "a", 2)]
    assert get_batch_reports(query)[-1]["state_rows"] == 1


def test_deduplication_shuffles_and_stores_one_row_per_event(spark, tmp_path, capsys):
    path = str(tmp_path / "counts")
    start_query = partial(
        counting.start_counting_mentions, path=path, once_per="event_id"
    )
    query = RestartHarness(spark, tmp_path, "mentions", start_query).deliver(
        [
            mention(entity, at(0), event_id=event_id)
            for entity in "abcde" * 2
            for event_id in "xy"
        ]
    )
    assert get_batch_reports(query)[0]["state_rows"] == 2
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_collect_set" in plan and "ObjectHashAggregate" not in plan
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"


def test_deduplication_handles_nulls_and_events_split_across_batches(spark, tmp_path):
    path = str(tmp_path / "counts")
    start_query = partial(
        counting.start_counting_mentions, path=path, once_per="event_id"
    )
    job = RestartHarness(spark, tmp_path, "mentions", start_query)
    rng = random.Random(3)
    sent = set()
    entities = ("a", "A", "", None, "long " * 60)
    event_times = (at(0), at(0, 30), None)
    candidates = list(
        product(entities, event_times, ("ORG", "", None), ("x", "y", "", None))
    )
    for _ in range(2):
        batch = rng.choices(candidates, k=150)
        sent.update(batch)
        job.deliver([mention(*row) for row in batch])
    job.deliver([mention("z", at(4))])
    job.repeat_last_batch()
    expected = Counter(
        (entity, entity_type)
        for entity, event_time, entity_type, _ in sent
        if event_time
    )
    counts_df = spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(path)
    assert rows(counts_df.drop("window_end")) == sort_rows(
        (at(minute), *key, count)
        for key, count in expected.items()
        for minute in (-1, 0)
    )


def test_provisional_counts_are_visible_immediately_and_updated(spark, tmp_path):
    def open_table():
        return counting.ProvisionalCounts(spark, str(tmp_path / "counts"))

    def read_counts():
        return rows(
            open_table().read(), "window_start", "entity", "mention_count", "is_final"
        )

    job = RestartHarness(
        spark, tmp_path, "mentions", lambda stream, run: open_table().start(stream, run)
    )
    job.deliver([mention("a", at(0))])
    assert read_counts() == [(at(-1), "a", 1, False), (at(0), "a", 1, False)]
    job.deliver([mention("a", at(1)), mention("b", at(3))])
    job.repeat_last_batch()
    assert read_counts() == [
        (at(-1), "a", 1, True),
        (at(0), "a", 2, False),
        (at(1), "a", 1, False),
        (at(2), "b", 1, False),
        (at(3), "b", 1, False),
    ]


def test_running_counts_publish_only_updated_rows(spark, tmp_path, dictionary, broker):
    job = RestartHarness(
        spark,
        tmp_path,
        "article_messages",
        partial(running.start_running_counts, extractor=dictionary, broker=broker),
    )
    job.deliver([make_article_message(1, "Acme in Jordan", at(900))])
    job.deliver([make_article_message(2, "Acme and Acme, very late", at(0))])
    job.repeat_last_batch()
    updates = [
        json.loads(payload)
        for (payload,) in rows(broker.read(RUNNING_COUNTS_TOPIC), "payload")
    ]
    counts = sorted((update["entity"], update["count"]) for update in updates)
    assert counts == [("Acme", 1), ("Acme", 2), ("Jordan", 1)]


def test_recount_overwrites_previous_output(spark, tmp_path, dictionary):
    messages_df = frame(
        spark, "article_messages", [make_article_message(1, "Acme", at(0, 30))]
    )
    output = VersionedTable(spark, str(tmp_path / "recount"))
    counting.recount(messages_df, dictionary, output, Windowing(timedelta(minutes=5)))
    assert rows(output.read(), "window_start") == [
        (at(start),) for start in range(-4, 1)
    ]
    counting.recount(
        messages_df,
        dictionary,
        output,
        Windowing(timedelta(minutes=3), timedelta(minutes=3)),
    )
    assert rows(output.read()) == [(at(0), at(3), "Acme", "ORG", 1)]


def test_table_larger_than_one_batch_is_replayed_in_time_order(
    spark, data_root, monkeypatch
):
    dataset_dir = data_root / "sf0.001"
    batch_bytes = (dataset_dir / "article_messages.parquet").stat().st_size // 3
    monkeypatch.setattr(
        replay,
        "DELIVERY_BYTES_PER_CORE",
        batch_bytes // spark.sparkContext.defaultParallelism,
    )
    counts_df = counting_jobs.count_entities_stream(spark, str(dataset_dir))
    assert (
        assert_matches_sql(
            counts_df, counting_sql.CLOSED_DICTIONARY_COUNTS, dataset_dir
        )
        > 0
    )
