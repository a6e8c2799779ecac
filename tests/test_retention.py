"""Test retention: rolling up expired partitions of the daily table into totals."""

from collections import defaultdict
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest

from namepulse.operators.ranking import get_top_entities
from namepulse.pipeline import Pipeline
from namepulse.sources.daily import DailyStore, read_counts, write_counts
from namepulse.sources.location import StoragePath
from namepulse.streaming import indexing
from tests.helpers import (
    RestartHarness,
    at,
    make_count_message,
    frame,
    sort_rows,
    rows,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60
OUTPUT_COLUMNS = (
    "day",
    "record_id",
    "entity",
    "entity_type",
    "mention_count",
    "records",
)

RECORDS = [
    (
        record_id,
        at(0),
        at(2),
        entity,
        entity_type,
        count,
        None if day is None else at(day * MINUTES_PER_DAY + minute),
    )
    for record_id, (entity, entity_type, count, day, minute) in enumerate(
        [
            ("Acme", "ORG", 2**31 - 1, 0, 0),
            ("Acme", "ORG", 2**31 - 1, 0, MINUTES_PER_DAY - 1),
            ("Acme", "ORG", None, 0, 5),
            ("Acme", None, 3, 0, 5),
            (None, None, 4, 1, 0),
            (None, None, 5, 1, 1),
            ("acme", "ORG", None, 1, 2),
            ("Acme", "ORG", 6, 1, 2),
            ("Acme", "ORG", 7, 2, 0),
            ("Zed", "GPE", 8, 3, 0),
            ("Zed", "GPE", 9, None, 0),
        ]
    )
]


def january_date(day):
    return date(2024, 1, day)


def reference_store(records, cutoff_date):
    expected, expired = [], defaultdict(list)
    for record_id, _, _, entity, entity_type, count, emitted_at in records:
        if emitted_at and emitted_at.date() < cutoff_date:
            expired[emitted_at.date(), None, entity, entity_type].append(count)
        else:
            expected.append(
                (
                    emitted_at and emitted_at.date(),
                    record_id,
                    entity,
                    entity_type,
                    count,
                    1,
                )
            )
    for key, counts in expired.items():
        non_null_counts = [count for count in counts if count is not None]
        expected.append(
            (*key, sum(non_null_counts) if non_null_counts else None, len(counts))
        )
    return sort_rows(expected)


def get_record_file_mtimes(table_dir):
    return {file: file.stat().st_mtime_ns for file in table_dir.glob("day=*/*.parquet")}


@pytest.fixture
def store(spark, tmp_path):
    daily_store = DailyStore(spark, str(tmp_path))
    daily_store.append(frame(spark, "stored_counts", RECORDS))
    return daily_store


def test_expire_rolls_up_and_deletes_only_expired_partitions(spark, tmp_path, store):
    ranking = rows(get_top_entities(store.read()))
    mtimes = get_record_file_mtimes(tmp_path)
    for day in (2, 3, 3, 2):
        store.expire(january_date(day))
    assert rows(
        DailyStore(spark, str(tmp_path)).read(), *OUTPUT_COLUMNS
    ) == reference_store(RECORDS, january_date(3))
    assert rows(get_top_entities(read_counts(spark, str(tmp_path)))) == ranking
    retained = {
        file: mtime
        for file, mtime in mtimes.items()
        if file.parent.name >= "day=2024-01-03"
    }
    assert (
        get_record_file_mtimes(tmp_path) == retained != mtimes
        and store.obsolete_files() == []
    )


@pytest.mark.parametrize("step, folded_until", [("publish_json", 1), ("remove", 3)])
def test_interrupted_expire_does_not_lose_or_duplicate_records(
    tmp_path, store, monkeypatch, step, folded_until
):
    def raise_connection_error(*_):
        raise ConnectionError("interrupted for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoragePath, step, raise_connection_error)
        store.expire(january_date(3))
    assert rows(store.read(), *OUTPUT_COLUMNS) == reference_store(
        RECORDS, january_date(folded_until)
    )
    store.expire(january_date(3))
    assert rows(store.read(), *OUTPUT_COLUMNS) == reference_store(
        RECORDS, january_date(3)
    )
    assert not list(tmp_path.glob("day=2024-01-01/*.parquet"))


def test_late_record_for_expired_day_is_visible_immediately_and_rolled_up_later(
    spark, store
):
    store.expire(january_date(9))
    late_record = (99, at(0), at(2), "Acme", "ORG", 10, at(MINUTES_PER_DAY))
    store.append(frame(spark, "stored_counts", [late_record]))
    expected = reference_store(RECORDS, january_date(9)) + reference_store(
        [late_record], date.min
    )
    assert rows(store.read(), *OUTPUT_COLUMNS) == sort_rows(expected)
    store.expire(january_date(9))
    assert rows(store.read(), *OUTPUT_COLUMNS) == reference_store(
        [*RECORDS, late_record], january_date(9)
    )


def test_files_from_other_runs_are_rolled_up_and_listed_but_not_deleted(
    spark, tmp_path
):
    write_counts(frame(spark, "stored_counts", RECORDS[:-1]), str(tmp_path))
    store = DailyStore(spark, str(tmp_path))
    mtimes = get_record_file_mtimes(tmp_path)
    store.expire(january_date(9))
    assert get_record_file_mtimes(tmp_path) == mtimes and set(
        map(Path, store.obsolete_files())
    ) == set(mtimes)
    assert rows(store.read(), *OUTPUT_COLUMNS) == reference_store(
        RECORDS[:-1], january_date(9)
    )
    for file in mtimes:
        file.unlink()
    assert rows(store.read(), *OUTPUT_COLUMNS) == reference_store(
        RECORDS[:-1], january_date(9)
    )


def test_ranking_requires_whole_day_bounds_for_expired_days(spark, tmp_path, store):
    store.expire(january_date(3))
    pipeline = Pipeline(spark, str(tmp_path / "_home"), table=str(tmp_path))
    assert rows(
        pipeline.rank(start=at(MINUTES_PER_DAY), end=at(2 * MINUTES_PER_DAY + 1))
    ) == [(1, "Acme", 13)]
    assert rows(pipeline.rank(latest_only=True)) == [
        (1, "Acme", 2**32 + 14),
        (2, "Zed", 8),
    ]
    with pytest.raises(ValueError, match="whole day"):
        pipeline.rank(start=at(MINUTES_PER_DAY + 1))


def test_indexing_job_deletes_only_its_own_expired_files_and_resumes(spark, tmp_path):
    table_dir = tmp_path / "table"
    now = datetime.now(UTC)
    start_query = partial(indexing.start_indexing, path=str(table_dir))
    job = RestartHarness(spark, tmp_path, "count_messages", start_query)
    job.deliver([make_count_message(1, "a", 1)])
    previous_run_files = set(get_record_file_mtimes(table_dir))
    job.inbox.put(
        [make_count_message(2, "a", 2**32), make_count_message(3, "a", 4, emitted=now)]
    )
    store = DailyStore(spark, str(table_dir))
    indexing.index_with_retention(job.inbox.stream, store, job.run, keep_days=7)
    assert set(table_dir.glob("day=2024-01-01/*.parquet")) == previous_run_files
    assert set(map(Path, store.obsolete_files())) == previous_run_files
    job.deliver([make_count_message(4, "a", 8)])
    assert rows(
        read_counts(spark, str(table_dir)), "record_id", "mention_count", "records"
    ) == [
        (None, 2**32 + 1, 2),
        (3, 4, 1),
        (4, 8, 1),
    ]


def test_expire_rejects_unpartitioned_table_and_handles_empty_table(spark, tmp_path):
    write_tables(tmp_path, stored_counts=RECORDS)
    with pytest.raises(ValueError, match="day folders"):
        DailyStore(spark, str(tmp_path)).expire(january_date(3))
    empty_store = DailyStore(spark, str(tmp_path / "_empty"))
    empty_store.append(frame(spark, "stored_counts", []))
    empty_store.expire(january_date(3))
    assert rows(empty_store.read(), *OUTPUT_COLUMNS) == []
