import os
import shlex
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from namepulse.cli import main, discover_jobs
from namepulse.models import capitalized_runs, spacy_model
from namepulse.operators.audits import publishing_lag
from namepulse.operators.count_messages import decode_counts
from namepulse.operators.recognizer import ModelExtractor
from namepulse.pipeline import Pipeline
from namepulse.settings import ARTICLES_TOPIC, COUNTS_TOPIC
from namepulse.sources.landing import Landing
from namepulse.sources.versioned import VersionedTable
from namepulse.streaming.lag import BoundedConsumer
from namepulse.streaming.runner import supervise
from tests.helpers import (
    StreamInputDir,
    make_count_message,
    frame,
    make_poll,
    rows,
    write_tables,
)

INITIAL_POLLS = [
    make_poll(1, 0, "Nord Bank hires Ada Lund", "Nord Bank rises"),
    make_poll(2, 9, "Ada Lund"),
]


def test_rerun_without_new_input_is_idempotent(spark, tmp_path):
    polls = StreamInputDir(spark, tmp_path / "polls", "feed_polls")
    pipeline = Pipeline(spark, str(tmp_path / "home"), drain=True)
    extractor = ModelExtractor(capitalized_runs)
    polls.put(INITIAL_POLLS)
    for _ in range(2):
        pipeline.run(polls.stream, extractor)
        assert rows(pipeline.rank()) == [(1, "Nord Bank", 4), (2, "Ada Lund", 2)]
    polls.put([make_poll(3, 9, "Ada Lund"), make_poll(4, 30, "Oslo Labs")])
    pipeline.run(polls.stream, extractor)
    assert rows(pipeline.rank(1)) == [(1, "Ada Lund", 6)]
    assert rows(pipeline.rank(where=F.col("entity_type") == "ORG")) == [
        (1, "Nord Bank", 4)
    ]


def test_latest_only_ranking_deduplicates_redelivered_counts(spark, tmp_path):
    pipeline = Pipeline(spark, str(tmp_path), drain=True)
    records = [(1, "twice", 3), (2, "twice", 3), (3, "once", 4)]
    messages = [(COUNTS_TOPIC, make_count_message(*record)[3]) for record in records]
    pipeline.broker.publish(frame(spark, "topic string, value string", messages))
    supervise(pipeline.index())
    assert rows(pipeline.rank()) == [(1, "twice", 6), (2, "once", 4)]
    assert rows(pipeline.rank(latest_only=True)) == [(1, "once", 4), (2, "twice", 3)]


def test_ranking_handles_counts_exceeding_int32(spark, tmp_path):
    pipeline = Pipeline(spark, str(tmp_path), drain=True)
    records = [(1, "Hot", 3_000_000_000), (2, "Cold", 5)]
    messages = [(COUNTS_TOPIC, make_count_message(*record)[3]) for record in records]
    pipeline.broker.publish(frame(spark, "topic string, value string", messages))
    supervise(pipeline.index())
    assert rows(pipeline.rank()) == [(1, "Hot", 3_000_000_000), (2, "Cold", 5)]


def test_backlog_is_processed_in_batches_without_skipping_old_files(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "polls", "feed_polls")
    extractor = ModelExtractor(capitalized_runs)
    pipeline = Pipeline(spark, str(tmp_path / "home"), drain=True)
    landing_zone = Landing(spark, str(tmp_path / "polls"), max_files=1)
    for poll_id in range(3):
        input_dir.put([make_poll(poll_id, 10 * poll_id, "Nord Bank")])
        time.sleep(0.02)
    pipeline.run(landing_zone, extractor)
    assert rows(pipeline.rank()) == [(1, "Nord Bank", 4)]
    assert len(list((tmp_path / "home" / "topics" / COUNTS_TOPIC).iterdir())) == 2
    input_dir.put([make_poll(3, 30, "Oslo Labs")])
    os.utime(tmp_path / "polls" / "0003.parquet", (1e9, 1e9))
    pipeline.run(landing_zone, extractor)
    assert rows(pipeline.rank()) == [(1, "Nord Bank", 6)]
    assert rows(
        publishing_lag(pipeline.broker.read(ARTICLES_TOPIC)).agg(F.sum("messages"))
    ) == [(4,)]


def test_concurrent_stages_propagate_counts(spark, tmp_path):
    polls = StreamInputDir(spark, tmp_path / "polls", "feed_polls")
    pipeline = Pipeline(spark, str(tmp_path / "home"))
    queries = [
        pipeline.ingest(polls.stream, every=None),
        pipeline.count(ModelExtractor(capitalized_runs)),
        pipeline.index(),
    ]
    try:
        polls.put(INITIAL_POLLS)
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows(pipeline.rank()) == [(1, "Nord Bank", 4), (2, "Ada Lund", 2)]


def test_latest_starting_offset_applies_only_to_first_run(spark, tmp_path):
    polls = StreamInputDir(spark, tmp_path / "polls", "feed_polls")
    pipeline = Pipeline(spark, str(tmp_path / "home"), drain=True)
    extractor = ModelExtractor(capitalized_runs)
    for batch in (
        INITIAL_POLLS,
        [make_poll(3, 10, "Oslo Labs"), make_poll(4, 20, "Oslo Labs")],
    ):
        polls.put(batch)
        supervise(pipeline.ingest(polls.stream))
        time.sleep(0.05)
        supervise(pipeline.count(extractor, starting="latest"))
    assert pipeline.broker.read(ARTICLES_TOPIC).count() == 5
    counts_df = decode_counts(pipeline.broker.read(COUNTS_TOPIC))
    assert rows(counts_df, "entity") == [("Oslo Labs",)] * 2


def test_one_failing_query_stops_the_others(spark, tmp_path):
    polls = StreamInputDir(spark, tmp_path / "polls", "feed_polls")
    polls.put(INITIAL_POLLS)
    pipeline = Pipeline(spark, str(tmp_path / "home"))
    with pytest.raises(StreamingQueryException, match="no_such_model"):
        pipeline.run(polls.stream, ModelExtractor(spacy_model("no_such_model")))
    assert spark.streams.active == []


def test_cli_runs_every_stage(spark, tmp_path, capsys):
    def run_cli(command):
        main([*shlex.split(command), "--home", str(tmp_path / "home"), "--once"])
        return capsys.readouterr().out

    def read_table(name):
        return VersionedTable(spark, str(tmp_path / name)).read()

    StreamInputDir(spark, tmp_path / "polls", "feed_polls").put(INITIAL_POLLS)
    write_tables(tmp_path, gazetteer=[("nord bank", "ORG"), ("ada lund", "PERSON")])
    run_cli(f"ingest --answers {tmp_path}/polls")
    run_cli(
        f"count --gazetteer {tmp_path}/gazetteer.parquet --starting earliest --window 3min"
    )
    run_cli("index")
    person_ranking = run_cli(
        """rank --top 1 --start 2020-01-01 --where "entity_type = 'PERSON'" """
    )
    assert "|1   |Ada Lund|3    |" in person_ranking

    model_args = "--model namepulse.models:capitalized_runs --max-chars none"
    run_cli(
        f"recount {model_args} --window '1 hour' --slide '1 hour' --output {tmp_path}/hourly"
    )
    assert rows(read_table("hourly"), "entity", "mention_count") == [
        ("Ada Lund", 2),
        ("Nord Bank", 2),
    ]

    run_cli(f"live-rank --output {tmp_path}/live")
    assert rows(read_table("live/ranking"))[0] == (1, "Nord Bank", 6)
    run_cli(f"compact --output {tmp_path}/compacted")
    assert "|1   |Nord Bank|6    |" in run_cli(f"rank --table {tmp_path}/compacted")

    run_cli(f"take-over {model_args} --name shorter")
    run_cli("repair")
    run_cli(f"aliases --output {tmp_path}/aliases")
    assert run_cli("expire --before 2999-01-01").endswith(".parquet\n")
    assert "|1   |Nord Bank|6    |" in run_cli(
        f"rank --repaired --aliases {tmp_path}/aliases"
    )
    run_cli(f"consume --limit 2 --output {tmp_path}/consumer")
    consumer = BoundedConsumer(spark, str(tmp_path / "consumer"), limit=2)
    assert rows(consumer.lag(), "delivery_no", "decoded", "lag_messages") == [
        (1, 2, 1),
        (2, 1, 0),
    ]


def test_cli_rejects_duration_without_unit(capsys):
    with pytest.raises(SystemExit):
        main(["count", "--home", "unused", "--window", "5"])
    assert "needs a unit" in capsys.readouterr().err


def test_cli_lists_all_builtin_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys() and all(descriptions.values())
