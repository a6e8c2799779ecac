"""Test running (non-windowed) counts, from landed feed responses to the top-10 ranking."""

import json
import os

import pytest

from namepulse.cli import main
from namepulse.models import capitalized_runs
from namepulse.operators import tagger
from namepulse.operators.dictionary import Dictionary
from namepulse.operators.recognizer import ModelExtractor
from namepulse.pipeline import RunningPipeline
from namepulse.sources.landing import Landing
from namepulse.streaming.runner import get_batch_reports
from namepulse.streaming.running import LatestCounts
from tests.helpers import (
    StreamInputDir,
    RestartHarness,
    delete_last_commit,
    frame,
    message,
    make_poll,
    rows,
)


def update(entity, count, trigger_second, since=None, entity_type="ORG"):
    payload = {"entity": entity, "entity_type": entity_type, "count": count}
    payload["trigger_at"] = f"2024-01-01 00:00:{trigger_second:02d}.000"
    return message(
        0, payload | ({"since": f"2023-01-0{since} 00:00:00.000"} if since else {})
    )


@pytest.fixture
def latest(spark, tmp_path):
    return LatestCounts(spark, str(tmp_path / "table"))


def test_ignores_stale_and_duplicate_messages(spark, tmp_path, latest):
    job = RestartHarness(spark, tmp_path, "count_messages", latest.start)
    assert rows(latest.read()) == []
    job.deliver([update("a", 5, 20, since=1), update("b", 2**40, 20, since=1)])
    # The clock moved backward before the count for "b" increased. The last two messages are
    # synthetic and deliberately malformed.
    updates = [
        update(*args, since=1) for args in [("a", 3, 10), ("a", 5, 20), ("b", 2**41, 5)]
    ]
    query = job.deliver([*updates, update("a", "many", 59), message(0, "{")])
    job.repeat_last_batch()
    assert rows(latest.read(), "entity", "mention_count") == [("a", 5), ("b", 2**41)]
    assert get_batch_reports(query)[0]["unusable_messages"] == 2


def test_counter_reset_overwrites_larger_counts(spark, tmp_path, latest):
    job = RestartHarness(spark, tmp_path, "count_messages", latest.start)
    job.deliver([update("own", 9, 10, since=1), update("foreign", 2, 30)])
    stale_updates = [update("own", 9, 40, since=1), update("foreign", 7, 10)]
    job.deliver([update("own", 1, 20, since=2), *stale_updates])
    assert rows(latest.read(), "entity", "mention_count") == [
        ("foreign", 2),
        ("own", 1),
    ]


@pytest.fixture(params=["dictionary", "trained", "own model"])
def extractor(request, spark, workspace):
    entities = [("Nord Bank", "ORG"), ("Ada Lund", "PERSON")]
    if request.param == "dictionary":
        return Dictionary(frame(spark, "gazetteer", entities), workspace)
    if request.param == "own model":
        return ModelExtractor(capitalized_runs)
    texts = [
        (n, f"{name} won {n}", [(0, len(name), label)])
        for n, (name, label) in enumerate(entities * 9)
    ]
    examples = tagger.build_examples_from_offsets(
        frame(spark, "annotated_texts", texts)
    )
    return tagger.Tagger.fit(examples, workspace, rounds=4)


def test_each_extractor_runs_end_to_end_and_counts_backfilled_responses(
    spark, tmp_path, extractor
):
    input_dir = StreamInputDir(spark, tmp_path / "polls", "feed_polls")
    landing_zone = Landing(spark, str(tmp_path / "polls"), max_files=1)
    pipeline = RunningPipeline(spark, str(tmp_path / "home"), drain=True)
    input_dir.put([make_poll(1, 900, "Nord Bank won 1", "Ada Lund won 2")])
    input_dir.put([make_poll(2, 901, "Nord Bank won 3")])
    pipeline.run(landing_zone, extractor)
    assert rows(pipeline.rank()) == [(1, "Nord Bank", 2), (2, "Ada Lund", 1)]

    for stage in ("ingest", "running-counts", "latest-counts"):
        delete_last_commit(pipeline.run_of(stage))
    input_dir.put([make_poll(3, 0, "Ada Lund won 4", "Ada Lund won 4")])
    os.utime(tmp_path / "polls" / "0002.parquet", (1e9, 1e9))
    pipeline.run(landing_zone, extractor)
    assert rows(pipeline.rank()) == [(1, "Ada Lund", 3), (2, "Nord Bank", 2)]


def test_cli_echoes_and_ranks_stored_counts(spark, tmp_path, capsys):
    StreamInputDir(spark, tmp_path / "polls", "feed_polls").put(
        [make_poll(1, 0, "Nord Bank hires Ada Lund")]
    )
    common_args = ["--home", str(tmp_path / "home"), "--once"]
    model_args = ["--model", "namepulse.models:capitalized_runs"]
    main(
        [
            "running",
            *common_args,
            *model_args,
            "--answers",
            str(tmp_path / "polls"),
            "--echo",
        ]
    )
    lines = capsys.readouterr().out.splitlines()
    echoed = sorted(
        json.loads(line)["entity"] for line in lines if line.startswith("{")
    )
    assert echoed == ["Ada Lund", "Nord Bank"]
    main(["running-rank", *common_args, "--where", "entity_type = 'ORG'"])
    assert "|1   |Nord Bank|1    |" in capsys.readouterr().out
