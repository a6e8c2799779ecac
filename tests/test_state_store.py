"""Test stateful streaming jobs with the RocksDB state store used in cluster deployments."""

from pathlib import Path

from pyspark import SparkFiles

from namepulse.plans import stories
from namepulse.schemas import WINDOW_COUNTS_SCHEMA
from namepulse.streaming.counting import start_counting_mentions
from namepulse.streaming.replay import ReplaySource, create_replay_config, feed_batches
from tests.helpers import article, at, frame, rows, write_tables

ARRIVALS = [
    (0, "a", "ORG", at(0)),
    (0, None, None, at(0)),
    (0, "no time", "ORG", None),
    (0, "b", "ORG", at(5)),
    (1, "a", "ORG", at(0)),
    (2, "late", "ORG", at(0)),
]


def count_arrivals(spark, workspace):
    schema = "delivery int, entity string, entity_type string, fetched_at timestamp"
    source = ReplaySource(frame(spark, schema, ARRIVALS), workspace.path("input"))
    path = workspace.path("counts")
    query = start_counting_mentions(
        source.stream, path, create_replay_config(workspace)
    )
    reports = feed_batches(query, source)
    return query, reports, spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(path)


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path, rocksdb):
    input_dir = write_tables(
        tmp_path, articles=[article("a", "h")], model_outputs=[("a", at(1), [], None)]
    )
    matches = stories.match_recognizer_answers_stream(spark, input_dir)
    assert rows(matches) == [("a", at(1), 0, "u", at(0))]
    manifests = Path(SparkFiles.getRootDirectory()).parent.rglob("MANIFEST-*")
    assert max(file.stat().st_blocks * 512 for file in manifests) < 2**20


def test_windows_are_emitted_and_evicted_with_late_null_and_duplicate_rows(
    spark, workspace, rocksdb
):
    query, reports, counts = count_arrivals(spark, workspace)
    assert rows(counts, "window_start", "entity", "mention_count") == [
        (at(-1), None, 1),
        (at(-1), "a", 2),
        (at(0), None, 1),
        (at(0), "a", 2),
    ]
    assert [report["dropped_as_late"] for report in reports] == [0, 0, 2, 0]
    assert (
        sum(batch.stateOperators[0].numRowsRemoved for batch in query.recentProgress)
        == 4
    )


def test_state_lookups_occur_only_for_updates(spark, workspace, rocksdb):
    query, reports, _ = count_arrivals(spark, workspace)
    state_operators = [batch.stateOperators[0] for batch in query.recentProgress]
    lookups = sum(op.customMetrics["rocksdbGetCount"] for op in state_operators)
    assert lookups <= sum(
        op.numRowsUpdated + op.numRowsDroppedByWatermark for op in state_operators
    )
    assert [report["state_rows"] for report in reports] == [None] * 4
    assert [report["state_rows_written"] for report in reports] == [6, 2, 0, 0]
    assert [report["state_rows_released"] for report in reports] == [0, 4, 0, 0]


def test_session_config_enables_state_row_tracking(spark, workspace, rocksdb):
    spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    _, reports, _ = count_arrivals(spark, workspace)
    assert [report["state_rows"] for report in reports] == [6, 2, 2, 2]
