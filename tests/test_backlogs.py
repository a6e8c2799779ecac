"""Backlog processing gives the same counts regardless of file modification times or file limit."""

import os
import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from namepulse.models import capitalized_runs
from namepulse.operators.article_messages import decode_articles
from namepulse.operators.recognizer import ModelExtractor
from namepulse.pipeline import Pipeline
from namepulse.settings import ARTICLES_TOPIC
from namepulse.sources.landing import Landing
from namepulse.sources.topics import FolderBroker
from namepulse.streaming.runner import get_batch_reports, supervise
from tests.helpers import make_arrow_table, make_poll, rows

# Simulates copying one source after the other. The last poll's windows stay open.
POLLS = [make_poll(n, 10 * n, "Alpha Bank", source="quillwire") for n in range(6)]
POLLS += [make_poll(10 + n, 10 * n, "Beta Bank", source="tidingsapi") for n in range(6)]
RANKING = [(1, "Alpha Bank", 10), (2, "Beta Bank", 10)]


def write_landing_files(landing_dir, polls, layout="parquet"):
    for index, (poll_id, source, polled_at, status, payload) in enumerate(polls):
        if layout == "parquet":
            path = landing_dir / f"copy [{poll_id}] 100%.parquet"
        else:
            path = (
                landing_dir
                / source
                / f"{int(polled_at.timestamp() * 1000)}_{poll_id}_{status}.json"
            )
        path.parent.mkdir(parents=True, exist_ok=True)
        if layout == "parquet":
            pq.write_table(make_arrow_table("feed_polls", [polls[index]]), path)
        else:
            path.write_text(payload)
        os.utime(path, (1.7e9 + index, 1.7e9 + index))
    return str(landing_dir)


@pytest.fixture
def pipeline(spark, tmp_path):
    return Pipeline(spark, str(tmp_path / "home"), drain=True)


@pytest.mark.parametrize(
    "max_files, order, layout",
    [
        (3, POLLS, "parquet"),
        (1, POLLS[::-1], "files"),
        (1000, random.Random(0).sample(POLLS, len(POLLS)), "parquet"),
    ],
    ids=["by source", "newest first", "all at once"],
)
def test_ranking_is_independent_of_max_files_and_arrival_order(
    spark, tmp_path, pipeline, max_files, order, layout
):
    polls = Landing(
        spark, write_landing_files(tmp_path / "polls", order, layout), layout, max_files
    )
    pipeline.run(polls, ModelExtractor(capitalized_runs))
    assert rows(pipeline.rank()) == RANKING and rows(pipeline.late.read()) == []
    batches = list((tmp_path / "home" / "topics" / ARTICLES_TOPIC).iterdir())
    assert len(batches) == {3: 4, 1: 6, 1000: 1}[max_files]


def test_counting_job_supports_one_file_per_trigger(spark, tmp_path, pipeline):
    supervise(
        pipeline.ingest(Landing(spark, write_landing_files(tmp_path / "polls", POLLS)))
    )
    articles_df = decode_articles(
        pipeline.broker.read(ARTICLES_TOPIC), kept=["arrived_at"]
    )
    file_ranges = rows(
        articles_df.groupBy("arrived_at").agg(F.min("fetched_at"), F.max("fetched_at"))
    )
    assert len(file_ranges) > 2 and all(
        prev[2] <= curr[1] for prev, curr in pairwise(file_ranges)
    )

    pipeline.broker = FolderBroker(spark, pipeline.broker.root, max_files_per_trigger=1)
    query = pipeline.count(ModelExtractor(capitalized_runs), "earliest")
    supervise(query)
    supervise(pipeline.index())
    assert rows(pipeline.rank()) == RANKING and len(get_batch_reports(query)) >= len(
        file_ranges
    )


def test_restart_resumes_mid_backlog_with_different_max_files(
    spark, tmp_path, pipeline, monkeypatch
):
    original_publish = FolderBroker.publish
    attempted_batches = []

    def flaky_publish(broker, messages, batch):
        attempted_batches.append(batch)
        if len(attempted_batches) == 3:
            raise ConnectionError("interrupted for the test")
        original_publish(broker, messages, batch)

    monkeypatch.setattr(FolderBroker, "publish", flaky_publish)
    landing_dir = write_landing_files(tmp_path / "polls", POLLS)
    with pytest.raises(StreamingQueryException):
        supervise(pipeline.ingest(Landing(spark, landing_dir, max_files=3)))
    supervise(pipeline.ingest(Landing(spark, landing_dir, max_files=7)))
    event_ids = rows(decode_articles(pipeline.broker.read(ARTICLES_TOPIC)), "event_id")
    assert len(event_ids) == len(set(event_ids)) == len(POLLS)
    assert [int(batch[-1]) for batch in attempted_batches] == [0, 1, 2, 2, 3]
