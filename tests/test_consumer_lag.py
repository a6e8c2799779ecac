"""The bounded consumer, against queues that are worked off one message at a time."""

import json
import logging
import random
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from namepulse.cli import main
from namepulse.settings import COUNTS_TOPIC
from namepulse.sources.claims import ClaimSource
from namepulse.sources.message_log import MessageLog
from namepulse.sources.topics import FolderBroker
from namepulse.streaming import lag
from namepulse.streaming.lag import BoundedConsumer, LagMonitor
from namepulse.streaming.runner import RunConfig
from tests.helpers import StreamInputDir, make_article_message, at, frame, rows


def make_queued_message(message_id, partition, minute, decodable=True):
    # The undecodable payload is synthetic and intentionally corrupt.
    payload = (
        make_article_message(message_id, "Acme", at(0))[3]
        if decodable
        else b'{"fetched_at\xff'
    )
    return (message_id, partition, at(minute), payload)


def backlog(partition_sizes, seed=0):
    rng = random.Random(seed)
    partitions = [
        partition for partition, size in partition_sizes.items() for _ in range(size)
    ]
    rng.shuffle(partitions)
    return [
        make_queued_message(n, p, rng.randrange(6), rng.random() < 0.7)
        for n, p in enumerate(partitions)
    ]


def reference_lag(messages, limit, threshold):
    queues = {partition: [] for _, partition, _, _ in messages}
    for message in sorted(messages, key=lambda message: (message[2], message[0])):
        queues[message[1]].append(message)
    report, batch_number = [], 0
    while any(queues.values()):
        batch_number += 1
        for partition in sorted(queues):
            consumed, remaining = queues[partition][:limit], queues[partition][limit:]
            decoded_count = sum(b"\xff" not in message[3] for message in consumed)
            lag_metrics = (
                len(remaining),
                remaining[0][2] if remaining else None,
                len(remaining) > threshold,
            )
            report.append(
                (batch_number, partition, len(consumed), decoded_count, *lag_metrics)
            )
            queues[partition] = remaining
    return report


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox", "article_messages")


@pytest.fixture
def drain(spark, tmp_path, inbox):
    def run_consumer(limit, threshold):
        consumer = BoundedConsumer(spark, str(tmp_path / "consumer"), limit, threshold)
        consumer.run(inbox.stream, RunConfig(str(tmp_path / "checkpoint"), drain=True))
        return consumer

    return run_consumer


def test_logs_lag_while_draining_backlog(spark, inbox, drain, caplog, many_tasks):
    def add_query_status(record):
        record.running = any(
            "bounded consumer" in query.name for query in spark.streams.active
        )
        return True

    messages = backlog({0: 13, 1: 5, 7: 1})
    inbox.put(messages[:9])
    inbox.put(messages[9:])
    with caplog.at_level(logging.INFO, lag.log.name), caplog.filtering(
        add_query_status
    ):
        consumer = drain(limit=4, threshold=5)
    expected = reference_lag(messages, 4, 5)
    assert rows(consumer.lag()) == expected
    log_records = [record for record in caplog.records if record.name == lag.log.name]
    actual = [(r.args[1], r.args[3], r.levelno == logging.WARNING) for r in log_records]
    assert actual == [(row[1], row[4], row[6]) for row in expected]
    assert log_records[0].levelno == logging.WARNING and log_records[0].running


@pytest.mark.parametrize("writes_before_the_crash", [1, 2])
def test_crash_recovery_produces_same_rows(
    inbox, drain, monkeypatch, writes_before_the_crash
):
    original_append_batch = lag.append_batch
    allowed_writes = iter(range(writes_before_the_crash))

    def failing_append_batch(*args):
        if next(allowed_writes, None) is None:
            raise ConnectionError("interrupted for the test")
        return original_append_batch(*args)

    messages = backlog({0: 9, 1: 4})
    inbox.put(messages)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lag, "append_batch", failing_append_batch)
        drain(limit=4, threshold=2)
    consumer = drain(limit=4, threshold=2)
    assert rows(consumer.lag()) == reference_lag(messages, 4, 2)
    decodable = [message[:2] for message in messages if b"\xff" not in message[3]]
    assert rows(consumer.articles(), "message_id", "partition_no") == decodable


def test_drained_consumer_resumes_with_new_messages_and_different_limit(inbox, drain):
    assert rows(drain(limit=5, threshold=0).lag()) == []
    inbox.put([make_queued_message(1, 0, 9)])
    drain(limit=5, threshold=0)
    inbox.put(
        [
            make_queued_message(2, 0, 4),
            make_queued_message(3, 0, 3),
            make_queued_message(4, 2, 5),
        ]
    )
    assert rows(drain(limit=1, threshold=0).lag()) == [
        (1, 0, 1, 1, 0, None, False),
        (2, 0, 1, 1, 1, at(4), True),
        (2, 2, 1, 1, 0, None, False),
        (3, 0, 1, 1, 0, None, False),
        (3, 2, 0, 0, 0, None, False),
    ]


def test_message_log_prunes_files_when_reading_offsets_across_segments(
    spark, tmp_path, many_tasks
):
    log = MessageLog(spark, str(tmp_path))
    initial = [make_queued_message(n, 0, 100 + n) for n in range(40)]
    backfilled = [make_queued_message(40 + n, 0, n) for n in range(40)] + [
        make_queued_message(99, 1, 0)
    ]
    for batch_id, messages in [("a", initial), ("a", initial), ("b", backfilled)]:
        log.append(frame(spark, "article_messages", messages[::-1]), batch_id)
    log = MessageLog(spark, str(tmp_path))
    cross_segment_df = log.read({0: (38, 43), 1: (1, 1), 5: (0, 9)})
    assert log.ends() == {0: 80, 1: 1}
    assert rows(cross_segment_df, "message_id") == [(n,) for n in range(38, 43)]
    assert (
        len(cross_segment_df.inputFiles())
        <= 4
        < len(list(tmp_path.glob("*/*.parquet")))
    )
    assert log.oldest_from({0: 3, 1: 1}) == {0: at(0).timestamp() * 10**6}


def test_claim_source_unpickles_when_package_is_not_importable(spark, tmp_path):
    MessageLog(spark, str(tmp_path)).claims(1)
    script = "import pickle, sys; sys.modules['namepulse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(ClaimSource), check=True
    )


def test_stage_on_folder_topic_is_rate_limited_and_logs_lag(spark, tmp_path, caplog):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    for size in (2, 3, 4):
        messages_df = frame(
            spark, "topic string, value string", [(COUNTS_TOPIC, "{}")] * size
        )
        broker.publish(messages_df.coalesce(1))
    main(
        [
            "index",
            "--home",
            str(tmp_path),
            "--once",
            "--max-files",
            "1",
            "--max-lag",
            "4",
        ]
    )
    actual = [
        (r.levelname, r.args[3]) for r in caplog.records if r.name == lag.log.name
    ]
    assert actual == [("WARNING", 7), ("INFO", 4), ("INFO", 0)]


def test_lag_monitor_parses_kafka_offsets(caplog):
    # Mock progress in the format reported by Spark's Kafka and file sources.
    kafka_source = SimpleNamespace(
        endOffset=json.dumps({"raw-articles": {"0": 10, "1": 70}}),
        latestOffset=json.dumps({"raw-articles": {"0": 500, "1": 70}}),
    )
    file_source = SimpleNamespace(endOffset='{"logOffset": 3}', latestOffset=None)
    progress = SimpleNamespace(
        name="count", durationMs={"addBatch": 1}, sources=[kafka_source, file_source]
    )
    with caplog.at_level(logging.INFO, lag.log.name):
        LagMonitor(threshold=100).onQueryProgress(SimpleNamespace(progress=progress))
    actual = [(record.levelname, *record.args[1:4]) for record in caplog.records]
    assert actual == [
        ("WARNING", 0, "raw-articles", 490),
        ("INFO", 1, "raw-articles", 0),
    ]
