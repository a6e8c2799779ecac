import json
from datetime import date
from functools import partial

import pyarrow.parquet as pq

from namepulse.operators import article_messages, count_messages
from namepulse.plans import messages as message_jobs
from namepulse.schemas import ARTICLE_FIELDS, COUNT_FIELDS
from namepulse.settings import CLEAN_ARTICLES_TOPIC, DEAD_LETTER_TOPIC
from namepulse.sources.topics import FolderBroker
from namepulse.streaming.articles import DEAD_LETTER_HEADERS_SCHEMA, start_dead_letters
from tests.helpers import (
    RestartHarness,
    article,
    at,
    make_count_message,
    frame,
    message,
    sort_rows,
    get_physical_plan,
    rows,
    write_tables,
)

# All payloads here are synthetic, and many are intentionally invalid.
VALID_ARTICLE = {
    "event_id": "3142C0C0-5745-4ea2-95d1-a94d6bc50af6",
    "source": "quillwire",
    "fetched_at": "2024-01-01T00:00:07Z",
    "headline": "Acme rises",
    "body": None,
    "url": "https://news.example/1",
    "category": "general",
}
SPECIAL_CHARS_TEXT = 'quote " slash \\ break \n\r tab \t nul \x00 line   📈'


def sent(**overrides):
    return json.dumps(VALID_ARTICLE | overrides).encode()


def make_messages_df(spark, table_name, payloads):
    return frame(
        spark, table_name, [message(n, payload) for n, payload in enumerate(payloads)]
    )


def test_article_encoding_preserves_special_characters(spark, tmp_path):
    records = [
        article("a", SPECIAL_CHARS_TEXT, time=at(0, 7.9)),
        article("b", "h", SPECIAL_CHARS_TEXT),
    ] * 2
    result = rows(
        message_jobs.encode_article_messages(
            spark, write_tables(tmp_path, articles=records)
        )
    )
    assert [row[:3] for row in result] == [
        ("a", "raw-articles", "2024-01-01T00:00:07Z")
    ] * 2 + [("b", "raw-articles", "2024-01-01T00:00:00Z")] * 2
    first = json.loads(result[0][3])
    last = json.loads(result[-1][3])
    assert tuple(first) == ARTICLE_FIELDS and "\n" not in result[0][3]
    assert (first["headline"], first["body"], last["body"]) == (
        SPECIAL_CHARS_TEXT,
        None,
        SPECIAL_CHARS_TEXT,
    )


def test_all_archived_articles_round_trip(spark, data_dir):
    archive = pq.read_table(f"{data_dir}/articles.parquet").to_pylist()
    for record in archive:
        record["fetched_at"] = record["fetched_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
    values = rows(message_jobs.encode_article_messages(spark, data_dir), "value")
    assert sort_rows(
        tuple(json.loads(value).values()) for (value,) in values
    ) == sort_rows(tuple(record.values()) for record in archive)


def test_count_messages_have_six_fields_and_fixed_timestamp_formats(spark, tmp_path):
    records = [
        (1, at(0, 0.5), at(2), SPECIAL_CHARS_TEXT, "ORG", 28, at(4, 7.600999)),
        (2, at(0), at(2), "", "GPE", 0, at(4)),
        (3, at(0), at(2), "Incomplete", None, 1, at(4)),
    ]
    input_dir = write_tables(tmp_path, stored_counts=records)
    first, second = rows(message_jobs.encode_count_messages(spark, input_dir))
    timestamps = (
        "2024-01-01 00:00:00",
        "2024-01-01 00:02:00",
        "2024-01-01 00:04:07.600",
    )
    assert first[:5] == (1, "entity-counts", *timestamps)
    fields = json.loads(first[5])
    assert tuple(fields) == COUNT_FIELDS
    assert list(fields.values()) == [
        *timestamps[:2],
        SPECIAL_CHARS_TEXT,
        "ORG",
        28,
        timestamps[2],
    ]
    assert second[4] == "2024-01-01 00:04:00.000"


INVALID_PAYLOADS = [
    (None, "empty"),
    (b"", "empty"),
    (b"{bad", "malformed_json"),
    (b"null", "malformed_json"),
    (b"[" + sent() + b"]", "malformed_json"),
    (sent() + b"x", "malformed_json"),
    (sent().replace(b"Acme", b"\xff\xfe"), "malformed_json"),
    (b"{}", "missing_time"),
    (sent(fetched_at=None), "missing_time"),
    (sent(fetched_at=1704067207), "bad_time"),
    (sent(fetched_at="2024-01-01T00:00:07+00:00"), "bad_time"),
]


def test_decoding_requires_only_valid_timestamp(spark):
    valid_payloads = [
        sent(headline=5, extra=[1]),
        b'{"fetched_at": "2024-01-01T05:30:07+0530"}',
    ]
    payloads = valid_payloads + [payload for payload, _ in INVALID_PAYLOADS]
    decoded_df = article_messages.decode_articles(
        make_messages_df(spark, "article_messages", payloads)
    )
    assert rows(decoded_df, "message_id", "fetched_at", "headline") == [
        (0, at(0, 7), "5"),
        (1, at(0, 7), None),
    ]


def test_each_payload_is_parsed_once(spark, data_dir):
    messages_df = spark.read.parquet(f"{data_dir}/article_messages.parquet")
    assert (
        get_physical_plan(article_messages.decode_articles(messages_df)).count(
            "from_json"
        )
        == 1
    )


def test_each_message_is_routed_unchanged_to_exactly_one_topic(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    job = RestartHarness(
        spark, tmp_path, "article_messages", partial(start_dead_letters, broker=broker)
    )
    job.deliver([message(100, sent())])
    job.deliver(
        [message(n, payload) for n, (payload, _) in enumerate(INVALID_PAYLOADS)]
        + [message(101, sent())]
    )
    job.repeat_last_batch()

    def read_topic(name):
        return rows(
            broker.read_with_headers(name, DEAD_LETTER_HEADERS_SCHEMA),
            "message_id",
            "payload",
            "reason",
        )

    assert read_topic(DEAD_LETTER_TOPIC) == [
        (n, *invalid_case) for n, invalid_case in enumerate(INVALID_PAYLOADS)
    ]
    assert read_topic(CLEAN_ARTICLES_TOPIC) == [
        (100, sent(), None),
        (101, sent(), None),
    ]


def test_reports_first_violation_per_field(spark):
    payloads = [
        sent(extra=1, body=" "),
        sent(
            event_id=VALID_ARTICLE["event_id"].replace("-4e", "-1e"),
            source=" quillwire",
            url=" ",
        ),
        sent(
            headline=5, body=["text"], category=None, fetched_at="2024-02-30T00:00:00Z"
        ),
        sent(headline="5", body="true"),
        b"[]",
    ]
    messages_df = make_messages_df(spark, "article_messages", payloads)
    assert rows(article_messages.find_field_violations(messages_df)) == [
        (1, "event_id", "bad_value"),
        (1, "source", "bad_value"),
        (1, "url", "blank"),
        (2, "body", "not_text"),
        (2, "category", "missing"),
        (2, "fetched_at", "bad_value"),
        (2, "headline", "not_text"),
    ]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"url": 1, "body": null, "url": "5", "": {"k": 1, "k": 2}}',
        b'{"url": 5}',
        b"{}",
        b"{",
    ]
    day = date(2024, 1, 1)
    assert rows(
        article_messages.profile_fields(
            make_messages_df(spark, "article_messages", payloads)
        )
    ) == [
        (day, "", "object", 1, False),
        (day, "body", "null", 1, True),
        (day, "url", "number", 1, False),
        (day, "url", "string", 1, True),
    ]


def make_count_payload(**overrides):
    return json.loads(make_count_message(0, "Acme", 28)[3]) | overrides


def test_coerce_counts_keeps_rows_with_invalid_values(spark):
    counts = [28, "28", "28.7", 28.0, 2**31, -1, None]
    payloads = [make_count_payload(count=count) for count in counts]
    payloads += [make_count_payload(trigger_at="pending"), "[]", None]
    coerced_df = count_messages.coerce_counts(
        make_messages_df(spark, "count_messages", payloads)
    )
    assert [
        row[1:] for row in rows(coerced_df, "message_id", "mention_count", "emitted_at")
    ] == [
        *((count, at(4)) for count in (28, 28, None, None, None, -1, None)),
        (28, None),
    ]


def test_reports_all_violations_per_count_message(spark):
    payloads = [
        make_count_payload(
            count="7", entity="5", window_end="2024-01-01T02:02:00+02:00"
        ),
        make_count_payload(count=0, entity=5, window_end="2024-01-01 00:00:00"),
        {},
        '{"count": 1',
    ]
    all_violations = [
        "bad_count",
        "bad_entity",
        "bad_trigger",
        "bad_type",
        "bad_window",
    ]
    assert rows(
        count_messages.find_count_violations(
            make_messages_df(spark, "count_messages", payloads)
        )
    ) == [
        (1, "bad_count"),
        (1, "bad_entity"),
        (1, "bad_window"),
        *((2, violation) for violation in all_violations),
        (3, "malformed_json"),
    ]
