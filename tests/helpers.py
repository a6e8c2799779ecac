"""Helpers for building small tables and streams. All test news texts and names are fictional."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from namepulse.schemas import TABLE_SCHEMAS
from namepulse.streaming.runner import RunConfig, supervise

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(minutes=0, seconds=0.0):
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark, schema, records):
    """Create a DataFrame from ``records``. ``schema`` is a table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, records), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(directory, **tables):
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(name, records), Path(directory) / f"{name}.parquet"
        )
    return str(directory)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float) and math.isfinite(value):
        return float(f"{value:.10g}")
    return value


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps normalized to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sort_rows(tuple(map(_normalize_value, row)) for row in records)


def sort_rows(records):
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        relation = conn.sql(sql)
        assert df.columns == relation.columns
        expected = Counter(
            tuple(map(_normalize_value, row)) for row in relation.fetchall()
        )
    actual = Counter(rows(df))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
    return expected.total()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_poll(poll_id, minute, *headlines, source="quillwire"):
    items = [
        {"headline": headline, "url": f"https://news.example/{n}"}
        for n, headline in enumerate(headlines)
    ]
    return (poll_id, source, at(minute), 200, json.dumps(items))


def mention(
    entity, time, entity_type="ORG", event_id="e", story_id=None, arrived_at=None
):
    return (event_id, story_id, time, entity, entity_type, arrived_at or time)


def article(event_id, headline, body=None, time=BASE_TIME, url="u", source="quillwire"):
    return (event_id, source, time, headline, body, url, "general")


def message(message_id, payload, arrived_at=BASE_TIME):
    """Build a row for either message table. Dict payloads are serialized as JSON."""
    return (
        message_id,
        0,
        arrived_at,
        json.dumps(payload) if isinstance(payload, dict) else payload,
    )


def make_article_message(message_id, headline, time, **fields):
    payload = {
        "fetched_at": time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "headline": headline,
        **fields,
    }
    return message(message_id, json.dumps(payload).encode())


def make_count_message(
    message_id, entity, count, start=BASE_TIME, emitted=None, arrived_at=BASE_TIME
):
    time_format = "%Y-%m-%d %H:%M:%S"
    payload = {
        "window_start": start.strftime(time_format),
        "window_end": (start + timedelta(minutes=2)).strftime(time_format),
        "entity": entity,
        "entity_type": "ORG",
        "count": count,
        "trigger_at": (emitted or start + timedelta(minutes=4)).strftime(
            f"{time_format}.%f"
        ),
    }
    return message(message_id, payload, arrived_at)


class StreamInputDir:
    """An input directory for a file stream, populated one Parquet file at a time."""

    def __init__(self, spark, directory, schema):
        self._folder = Path(directory)
        self._folder.mkdir(parents=True)
        self._schema = schema
        self.stream = spark.readStream.schema(
            TABLE_SCHEMAS.get(schema, schema)
        ).parquet(str(directory))

    def put(self, records):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._schema, records),
            self._folder / f"{file_index:04d}.parquet",
        )


def delete_last_commit(run):
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    commits_dir = Path(run.checkpoint) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    for file in commits_dir.glob(f".{last_commit.name}.crc"):
        file.unlink()
    last_commit.unlink()


class RestartHarness:
    """Restarts a job for every input batch, so all of its state must be recovered from storage."""

    def __init__(self, spark, directory, schema, start):
        self.inbox = StreamInputDir(spark, Path(directory) / "inbox", schema)
        self.run = RunConfig(str(Path(directory) / "checkpoint"), drain=True)
        self._start = start

    def deliver(self, records=()):
        if records:
            self.inbox.put(records)
        query = self._start(self.inbox.stream, run=self.run)
        supervise(query)
        return query

    def repeat_last_batch(self):
        delete_last_commit(self.run)
        return self.deliver()
