"""The streaming job routes late mentions to a side output, and repair counts each exactly once."""

import logging
import random
from collections import Counter
from datetime import timedelta

import pytest

from namepulse.models import capitalized_runs
from namepulse.operators.recognizer import ModelExtractor
from namepulse.operators.windows import measure_late_data_loss
from namepulse.pipeline import Pipeline
from namepulse.settings import Windowing
from namepulse.streaming import lateness
from namepulse.streaming.lateness import RepairableCounts
from namepulse.streaming.replay import ReplaySource, create_replay_config, feed_batches
from namepulse.streaming.runner import RunConfig, supervise
from tests.helpers import (
    StreamInputDir,
    RestartHarness,
    at,
    delete_last_commit,
    frame,
    mention,
    make_poll,
    rows,
)


def test_side_output_records_late_rows_and_missed_windows(spark, workspace, caplog):
    arrivals = [
        (0, "a", at(0, 10)),
        (0, "b", at(5)),
        (1, "just in time", at(0, 20)),
        (2, "late", at(0, 30)),
        (2, "half", at(2, 59)),
        (2, "half", at(1, 0)),
        (2, "edge", at(3)),
    ]
    arrivals_df = frame(
        spark, "delivery int, entity string, fetched_at timestamp", arrivals
    )
    source = ReplaySource(
        arrivals_df.selectExpr("*", "'ORG' as entity_type"), workspace.path("input")
    )
    store = RepairableCounts(spark, workspace.path("store"))
    with caplog.at_level(logging.INFO, lateness.log.name):
        feed_batches(
            store.start(source.stream, create_replay_config(workspace)), source
        )
    assert rows(store.late.read(), "delivery", "fetched_at", "missed.window_start") == [
        (2, at(0, 30), [at(-1), at(0)]),
        (2, at(1), [at(0), at(1)]),
        (2, at(2, 59), [at(1)]),
    ]
    logged_metrics = [
        record.args for record in caplog.records if record.name == lateness.log.name
    ]
    assert logged_metrics == [*rows(measure_late_data_loss(arrivals_df)), (3, 0, 0)]
    assert rows(store.late.losses().drop("job_started")) == [(2, 3, 5)]


def test_mentions_are_counted_exactly_once_across_crashes_and_repairs(spark, tmp_path):
    window_config = Windowing(
        timedelta(seconds=150), timedelta(minutes=1), timedelta(seconds=45)
    )
    store = RepairableCounts(spark, str(tmp_path / "store"), window_config)
    rng = random.Random(2)
    job = RestartHarness(spark, tmp_path, "mentions", store.start)
    repair_config, sent = RunConfig(str(tmp_path / "repair"), drain=True), []
    for max_second in (600, 900, 1500):
        batch = [
            (rng.choice("ab"), n)
            for n in [max_second, *rng.sample(range(max_second), 40)]
        ]
        sent += batch * 2
        job.deliver(
            [mention(entity, at(seconds=second)) for entity, second in batch * 2]
        )
        job.repeat_last_batch()
        supervise(store.late.start_repair(repair_config))
    delete_last_commit(repair_config)
    supervise(store.late.start_repair(repair_config))
    expected = Counter(
        (at(seconds=window_start), entity)
        for entity, second in sent
        for window_start in range(-120, 1500 - 45 - 150 + 1, 60)
        if window_start <= second < window_start + 150
    )
    actual = rows(store.read())
    assert {(row[0], row[2]): row[6] for row in actual} == expected
    assert all(row[4] + row[5] == row[6] for row in actual)
    assert {(min(row[4], 1), min(row[5], 1)) for row in actual} == {
        (1, 1),
        (1, 0),
        (0, 1),
    }
    with pytest.raises(ValueError, match="checkpoint"):
        store.late.start_repair(RunConfig(str(tmp_path / "another"), drain=True))


def test_pipeline_retains_late_rows_and_runs_model_once_per_text(spark, tmp_path):
    call_log = tmp_path / "calls"

    def load_model():
        model = capitalized_runs()

        def log_and_predict(text):
            with call_log.open("a") as file:
                file.write(f"{text}\n")
            return model(text)

        return log_and_predict

    polls = StreamInputDir(spark, tmp_path / "polls", "feed_polls")
    pipeline = Pipeline(spark, str(tmp_path / "home"), drain=True)
    for batch in (
        [make_poll(1, 0, "Nord Bank"), make_poll(2, 30, "Oslo Labs")],
        [make_poll(3, 1, "Ada Lund")],
    ):
        polls.put(batch)
        pipeline.run(polls.stream, ModelExtractor(load_model))
    assert sorted(call_log.read_text().split(" \n")) == [
        "",
        "Ada Lund",
        "Nord Bank",
        "Oslo Labs",
    ]
    assert rows(pipeline.rank(repaired=True)) == [(1, "Nord Bank", 2)]
    assert rows(pipeline.late.losses(), "late_rows", "missed_windows") == [(1, 2)]
    supervise(pipeline.repair())
    repaired_ranking = [(1, "Ada Lund", 2), (2, "Nord Bank", 2)]
    assert rows(pipeline.rank(repaired=True)) == repaired_ranking

    # The late row's second window was never published, so the replacement job recomputes it.
    supervise(pipeline.take_over(ModelExtractor(capitalized_runs), "second"))
    supervise(pipeline.index())
    assert rows(pipeline.rank()) == [(1, "Nord Bank", 2), (2, "Ada Lund", 1)]
    assert rows(pipeline.rank(repaired=True)) == repaired_ranking
