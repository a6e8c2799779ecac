from datetime import date

from namepulse.operators import audits
from namepulse.operators.count_messages import decode_counts
from namepulse.operators.dictionary import Dictionary
from tests.helpers import (
    make_article_message,
    at,
    make_count_message,
    frame,
    message,
    rows,
)


def test_publishing_lag_uses_only_messages_with_valid_timestamps(spark):
    fetch_times = [at(0), at(-2), at(-2, -1), at(0, 30)]
    valid_messages = [
        make_article_message(i, "h", time) for i, time in enumerate(fetch_times)
    ]
    messages_df = frame(
        spark,
        "article_messages",
        [*valid_messages, message(9, b"{}"), message(10, None)],
    )
    assert rows(audits.publishing_lag(messages_df)) == [(0, at(0), 4, 52.75, 121.0, 1)]


def test_reconciliation_uses_latest_emitted_count(spark):
    published = [
        make_count_message(1, "same", 1, emitted=at(4)),
        make_count_message(2, "same", 2, emitted=at(5)),
        make_count_message(3, "changed", 2),
        make_count_message(4, "lost", 1),
        make_count_message(5, "unreadable", "many"),
    ]
    stored = [("same", 2), ("same", 2), ("changed", 1), ("older", 1), (None, 1)]
    records = [
        (n, at(0), at(2), name, "ORG", count, None)
        for n, (name, count) in enumerate(stored)
    ]
    reconciliation_df = audits.reconcile_counts(
        decode_counts(frame(spark, "count_messages", published)),
        frame(spark, "stored_counts", records),
    )
    assert rows(reconciliation_df) == [(date(2024, 1, 1), 1, 1, 1, 1)]


def test_gazetteer_problems(spark, workspace):
    entries = [("Acme", "ORG"), ("ACME", "ORG"), ("Acme Bank", "ORG"), (None, None)]
    entries += [("Jordan", "GPE"), ("Jordan", "PERSON"), ("Jordan", "LOC")]
    entries += [("AT&T", "ORG"), ("at t", "ORG"), ("&", "ORG")]
    gazetteer_df = frame(spark, "gazetteer", entries)
    assert rows(
        audits.gazetteer_problems(gazetteer_df, Dictionary(gazetteer_df, workspace))
    ) == [
        (None, None, "no_tokens"),
        (None, None, "uncounted_type"),
        ("&", "ORG", "no_tokens"),
        ("AT&T", "ORG", "several_spellings"),
        ("Acme Bank", "ORG", "contains_name"),
        ("Jordan", "GPE", "several_types"),
        ("Jordan", "LOC", "uncounted_type"),
        ("Jordan", "PERSON", "several_types"),
        ("at t", "ORG", "several_spellings"),
    ]
