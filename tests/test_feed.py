import json
from functools import partial

from namepulse.operators import feed
from namepulse.operators.article_messages import decode_articles
from namepulse.settings import ARTICLES_TOPIC, FEED_REJECTS_TOPIC
from namepulse.sources.landing import read_poll_responses
from namepulse.sources.topics import FolderBroker
from namepulse.streaming.ingest import ORIGIN_HEADERS_SCHEMA, start_ingest
from namepulse.streaming.runner import get_batch_reports
from tests.helpers import RestartHarness, at, frame, get_physical_plan, rows


def item(url="u", headline="h", **fields):
    return {"headline": headline, "url": url, **fields}


def make_poll(poll_id, payload, status=200, time=None, source="quillwire"):
    body = (
        payload
        if payload is None or isinstance(payload, str)
        else json.dumps(payload, indent=1)
    )
    return (poll_id, source, time or at(0, 10 * poll_id), status, body)


def answers(spark, *polls):
    return feed.parse_responses(frame(spark, "feed_polls", polls))


def test_items_are_normalized(spark):
    items = [
        item(" u1 ", "\t Acme rises \n", summary="", category=" top news "),
        item("u2", 5, summary="  ", category=" ", source="other"),
        item("u3", summary=None),
        item("  "),
        item(headline=None),
    ]
    articles_df = feed.to_articles(answers(spark, make_poll(1, items)))
    assert rows(
        articles_df, "item_no", "headline", "body", "url", "category", "source"
    ) == [
        (0, "Acme rises", None, "u1", "top news", "quillwire"),
        (1, "5", "  ", "u2", "general", "quillwire"),
        (2, "h", None, "u3", "general", "quillwire"),
    ]


def test_invalid_array_elements_are_rejected_individually(spark):
    stringified_item = json.dumps(item())
    elements = [
        None,
        "sponsored",
        item("a"),
        7,
        [item()],
        stringified_item,
        {},
        item(None),
    ]
    validated_df = feed.validate_responses(answers(spark, make_poll(1, elements)))
    assert rows(validated_df, "item_no", "reason", "item.url") == [
        (0, "not_an_object", None),
        (1, "not_an_object", None),
        (2, None, "a"),
        (3, "not_an_object", None),
        (4, "not_an_object", None),
        (5, "not_an_object", None),
        (6, "no_headline", None),
        (7, "no_url", None),
    ]
    raw = dict(rows(validated_df, "item_no", "raw"))
    assert (raw[1], raw[2], json.loads(raw[7])) == ("sponsored", None, item(None))


def test_invalid_responses_are_rejected_entirely(spark):
    # Synthetic responses, intentionally malformed.
    responses_df = answers(
        spark,
        make_poll(1, [item()], status=None),
        make_poll(2, [item()], status=429),
        make_poll(3, {"error": "limit"}),
        make_poll(4, '[{"headline": "h", "url": "u"}, {"head'),
        make_poll(5, "[] <html>"),
        make_poll(6, None),
        make_poll(7, []),
        make_poll(8, [item(), item(), None], status=304),
    )
    assert rows(
        feed.with_item_counts(responses_df),
        "poll_id",
        "outcome",
        "fetched",
        "published",
    ) == [
        (1, "no_response", 0, 0),
        (2, "http_error", 0, 0),
        *((poll_id, "not_a_list", 0, 0) for poll_id in (3, 4, 5, 6)),
        (7, "ok", 0, 0),
        (8, "ok", 3, 2),
    ]
    rejected_df = feed.validate_responses(responses_df).filter("item_no = -1")
    assert rows(rejected_df, "poll_id") == [(poll_id,) for poll_id in range(1, 7)]
    assert (5, "[] <html>") in rows(rejected_df, "poll_id", "raw")


def test_overlap_uses_previous_successful_poll_per_source_across_gaps(
    spark, workspace, many_tasks
):
    responses_df = answers(
        spark,
        make_poll(1, [item("a"), item(" a"), item("b", headline="")], time=at(0)),
        make_poll(2, [item("b"), item("c")], time=at(0)),
        make_poll(3, [item("z")], status=503, time=at(30)),
        make_poll(4, [item("a"), item("c"), item("z")], time=at(600)),
        make_poll(5, [item("a")], time=at(1), source="tidingsapi"),
        make_poll(6, [], time=at(601)),
    )
    overlap_df = feed.compute_poll_overlap(responses_df, workspace)
    assert rows(overlap_df, "poll_id", "urls", "repeated_urls", "new_urls") == [
        (1, 2, 0, 2),
        (2, 2, 1, 1),
        (4, 3, 1, 1),
        (5, 1, 0, 1),
        (6, 0, 0, 0),
    ]


def test_outage_counts_only_failures_strictly_within_its_bounds(
    spark, workspace, many_tasks
):
    success_times = [at(0), at(1), at(2, 0.001), at(500)]
    failure_times = [at(-5), at(1), at(1, 30), at(1, 30), at(300), at(500), at(900)]
    polls = [make_poll(n, [], time=time) for n, time in enumerate(success_times)]
    polls += [
        make_poll(10 + n, None, status=502, time=time)
        for n, time in enumerate(failure_times)
    ]
    assert rows(feed.find_outages(answers(spark, *polls), workspace)) == [
        ("quillwire", at(1), at(2, 0.001), 2),
        ("quillwire", at(2, 0.001), at(500), 1),
    ]


def test_reads_one_response_per_file(spark, tmp_path):
    source_dir = tmp_path / "tidingsapi"
    source_dir.mkdir()
    (source_dir / "1704067210500_7_200.json").write_text(
        json.dumps([item("a"), item("b")], indent=2)
    )
    (source_dir / "1704067220000_8_none.json").write_text("timed out")
    (source_dir / "notes.json").write_text("[]")
    stats_df = feed.with_item_counts(
        feed.parse_responses(read_poll_responses(spark, str(tmp_path), "files"))
    )
    assert rows(stats_df, "poll_id", "source", "polled_at", "outcome", "published") == [
        (7, "tidingsapi", at(0, 10.5), "ok", 2),
        (8, "tidingsapi", at(0, 20), "no_response", 0),
    ]


def test_ingest_publishes_each_item_once_across_restarts(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    job = RestartHarness(
        spark, tmp_path, "feed_polls", partial(start_ingest, broker=broker)
    )
    first_query = job.deliver(
        [make_poll(1, [item("a"), item("")]), make_poll(2, None, status=500)]
    )
    job.deliver([make_poll(3, [item("a", summary="text")], time=at(0, 30.9))])
    job.repeat_last_batch()

    (report,) = get_batch_reports(first_query)
    assert {
        "polls": 2,
        "failed_polls": 1,
        "fetched": 2,
        "published": 1,
    }.items() <= report.items()
    published_df = broker.read(ARTICLES_TOPIC)
    assert rows(decode_articles(published_df), "fetched_at", "url", "body") == [
        (at(0, 10), "a", None),
        (at(0, 30), "a", "text"),
    ]
    events = [json.loads(payload) for (payload,) in rows(published_df, "payload")]
    assert [len(event) for event in events] == [7, 7]
    assert events[0]["event_id"] != events[1]["event_id"]


def test_ingest_can_quarantine_rejected_records(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    job = RestartHarness(
        spark,
        tmp_path,
        "feed_polls",
        partial(start_ingest, broker=broker, quarantine=True),
    )
    job.deliver(
        [
            make_poll(1, [item("a"), "sponsored"]),
            make_poll(2, "Bad gateway", status=502),
        ]
    )
    published_df = broker.read_with_headers(ARTICLES_TOPIC, ORIGIN_HEADERS_SCHEMA)
    assert rows(published_df, "poll_id", "item_no") == [(1, 0)]
    rejects = rows(
        broker.read_with_headers(FEED_REJECTS_TOPIC, ORIGIN_HEADERS_SCHEMA),
        "poll_id",
        "payload",
    )
    assert [json.loads(payload) for _, payload in rejects] == [
        {"source": "quillwire", "reason": "not_an_object", "raw": "sponsored"},
        {"source": "quillwire", "reason": "http_error", "raw": "Bad gateway"},
    ]


def test_ingest_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    polls_df = read_poll_responses(spark, f"{data_dir}/feed_polls.parquet")
    plan = get_physical_plan(feed.to_articles(feed.parse_responses(polls_df)))
    assert "Exchange" not in plan and "Python" not in plan
