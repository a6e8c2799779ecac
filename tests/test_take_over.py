"""Test cutover to a new counting job that resumes from published counts, not the old checkpoint."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from namepulse.models import capitalized_runs
from namepulse.operators.count_messages import decode_counts
from namepulse.operators.recognizer import ModelExtractor
from namepulse.pipeline import Pipeline
from namepulse.plans import counting, counting_sql
from namepulse.settings import ARTICLES_TOPIC, COUNTS_TOPIC, Windowing
from namepulse.streaming.runner import supervise
from tests.helpers import (
    make_article_message,
    assert_matches_sql,
    at,
    delete_last_commit,
    frame,
    mention,
    rows,
    write_tables,
)

EXTRACTOR = ModelExtractor(capitalized_runs)


def send(pipeline, topic, values):
    messages = [(topic, value) for value in values]
    pipeline.broker.publish(
        frame(pipeline.spark, "topic string, value binary", messages)
    )


def send_articles(pipeline, minutes):
    send(
        pipeline,
        ARTICLES_TOPIC,
        [make_article_message(0, "Nord Bank", at(m))[3] for m in minutes],
    )


def windows(minutes, length, first_start, last_start):
    counts = Counter(
        s
        for m in minutes
        for s in range(first_start, last_start + 1)
        if s <= m < s + length
    )
    return [
        (at(start), at(start + length), count)
        for start, count in sorted(counts.items())
    ]


def test_successive_cutovers_do_not_skip_or_duplicate_windows(spark, tmp_path):
    old_pipeline = Pipeline(
        spark, str(tmp_path), drain=True, windowing=Windowing(timedelta(minutes=5))
    )
    new_pipeline = replace(old_pipeline, windowing=Windowing())
    minutes = [n / 2 for n in range(70)]
    send_articles(old_pipeline, minutes[:31])
    supervise(old_pipeline.count(EXTRACTOR, "earliest"))
    # Deliberately corrupt the old checkpoint and publish a malformed message.
    checkpoint_files = [
        file
        for file in (tmp_path / "checkpoints" / "count").rglob("*")
        if file.is_file()
    ]
    for file in checkpoint_files:
        file.write_bytes(b"unusable")
    send(old_pipeline, COUNTS_TOPIC, [b'{"window_start": "2099-01-01 00:00:00"}'])

    send_articles(new_pipeline, minutes[31:45])
    supervise(new_pipeline.take_over(EXTRACTOR, "second"))
    delete_last_commit(new_pipeline.run_of("count-second"))
    send_articles(new_pipeline, minutes[45:55])
    supervise(new_pipeline.take_over(EXTRACTOR, "second"))
    send_articles(new_pipeline, minutes[55:])
    supervise(new_pipeline.take_over(EXTRACTOR, "third"))

    published = decode_counts(new_pipeline.broker.read(COUNTS_TOPIC), ["entity"])
    expected = windows(minutes, 5, -4, 5) + windows(minutes, 2, 6, 30)
    assert rows(published, "window_start", "window_end", "mention_count") == expected
    assert rows(new_pipeline.late.read()) == [] and all(
        file.read_bytes() == b"unusable" for file in checkpoint_files
    )


@pytest.mark.parametrize("minutes", [[-3, -1, 0, 9], [0, 1, 9], [-30, -12, -11, -1]])
def test_cutover_handles_empty_input_or_output_in_either_job(spark, tmp_path, minutes):
    times = [counting._CUTOVER_TIME + timedelta(minutes=minute) for minute in minutes]
    input_dir = write_tables(
        tmp_path, mentions=[mention("Acme", time) for time in times]
    )
    counts = counting.take_over_counts_stream(spark, input_dir)
    assert assert_matches_sql(counts, counting_sql.COUNTS_ACROSS_CUTOVER, input_dir) > 0
