"""JSON injection tests: synthetic, malformed payloads that try to close the parser's wrapper array."""

from namepulse.operators.article_messages import route_dead_letters
from namepulse.plans import feed
from tests.helpers import at, frame, message, rows

FORGED_SUFFIXES = [
    ",null,null] junk",
    ",null] junk",
    ",{}] junk",
    ",[]] junk",
    "]",
    ",null",
]


def test_message_with_forged_suffix_is_rejected_as_malformed_json(spark):
    article = '{"fetched_at":"2025-03-04T00:00:07Z","headline":1.50}'
    messages = [
        message(n, (article + suffix).encode())
        for n, suffix in enumerate(FORGED_SUFFIXES)
    ]
    routed_df = route_dead_letters(frame(spark, "article_messages", messages))
    assert rows(routed_df, "reason") == [("malformed_json",)] * len(FORGED_SUFFIXES)


def test_response_with_forged_suffix_is_rejected_as_not_a_list(spark, tmp_path):
    source_dir = tmp_path / "feed_polls" / "quillwire"
    source_dir.mkdir(parents=True)
    for poll_id, suffix in enumerate(["", *FORGED_SUFFIXES]):
        filename = f"{int(at().timestamp()) * 1000}_{poll_id}_200.json"
        (source_dir / filename).write_text('[{"headline":"h","url":"u"}]' + suffix)
    outcomes = rows(
        feed.poll_stats(spark, str(tmp_path), layout="files"), "poll_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == ["ok"] + ["not_a_list"] * len(
        FORGED_SUFFIXES
    )
