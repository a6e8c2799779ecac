import json
import unicodedata
import uuid
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namepulse.functions import times
from namepulse.functions.ids import stable_uuid
from namepulse.functions.payloads import (
    get_json_type,
    parse_json_skeleton,
    whole_number,
    with_parsed_json,
)
from namepulse.functions.text import (
    article_content,
    has_text,
    normalize_name,
    strip,
    tokens,
)
from namepulse.settings import Windowing
from tests.helpers import at, frame, rows


def evaluate_expression(spark, column_fn, values, data_type="string"):
    df = frame(spark, f"n int, v {data_type}", list(enumerate(values)))
    return [value for _, value in rows(df, "n", column_fn(F.col("v")))]


def test_normalize_name_capitalizes_after_any_uncased_character(spark):
    expected = {
        "IBM": "Ibm",
        "AT&T": "At&T",
        "McDonald's": "Mcdonald'S",
        "u.s.": "U.S.",
        "3m co": "3M Co",
        "coca-cola": "Coca-Cola",
        "éire ÇA": "Éire Ça",
        " new \n york\x1f": "New York",
        "ßeta ΟΔΟΣ ǆungla": "Sseta Οδος ǅungla",
        "ザabc": "ザAbc",
        " ": "",
        None: None,
    }
    assert evaluate_expression(spark, normalize_name, expected) == list(
        expected.values()
    )


def _is_stable_unicode_char(char):
    """Return True if Python and Java agree on this character despite different Unicode versions."""
    legacy_category = unicodedata.ucd_3_2_0.category(char)
    return (
        legacy_category not in ("Cn", "Cs")
        and legacy_category == unicodedata.category(char)
        and char != "Σ"
    )


_TEXTS = st.text(
    st.sampled_from(" \t\n\x1c\x85\xa0 　aB'-.9")
    | st.characters(max_codepoint=0x52F).filter(_is_stable_unicode_char),
    max_size=12,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(_TEXTS, min_size=60, max_size=60))
def test_strip_and_normalize_name_match_python(spark, texts):
    actual = evaluate_expression(
        spark, lambda v: F.array(strip(v), normalize_name(v)), texts
    )
    assert actual == [[text.strip(), " ".join(text.split()).title()] for text in texts]


def test_has_text_is_false_for_null_empty_or_whitespace(spark):
    values = [None, "", "  \x1f\n", "​", " x "]
    assert evaluate_expression(spark, has_text, values) == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_tokens_are_lowercase_alphanumeric_sequences(spark):
    assert evaluate_expression(spark, tokens, ["AT&T's X-25, Çà_va 📈", ""]) == [
        ["at", "t", "s", "x", "25", "çà", "va"],
        [],
    ]


def test_article_content_concatenates_headline_and_body_and_truncates_by_code_point(
    spark,
):
    articles_df = frame(
        spark,
        "headline string, body string",
        [("📈📈", None), ("ab", "cdef"), (None, "x")],
    )
    assert rows(articles_df, article_content(4)) == [("ab c",), ("x",), ("📈📈 ",)]
    assert ("ab cdef",) in rows(articles_df, article_content(None))


def test_parse_fetch_time_requires_strict_format(spark):
    expected = {
        "2024-01-01T00:00:07Z": at(0, 7),
        "2024-01-01T00:00:07+0530": at(-330, 7),
        "2024-01-01T00:00:07-05": at(300, 7),
        "2024-01-01T00:00:07+00:00": None,
        "2024-01-01T00:00:07.123Z": None,
        "2024-01-01T00:00:07": None,
        "2024-01-01T00:00:07Z\n": None,
        "2023-02-29T00:00:07Z": None,
        "2024-01-01T24:00:00Z": None,
        "1704067207": None,
    }
    assert evaluate_expression(spark, times.parse_fetch_time, expected) == list(
        expected.values()
    )


def test_parse_count_time_accepts_plain_utc_or_iso_with_offset(spark):
    expected = {
        "2024-01-01 00:00:01": at(0, 1),
        "2024-01-01 00:00:01.6": at(0, 1.6),
        "2024-01-01T00:00:01.600Z": at(0, 1.6),
        "2024-01-01T02:00:01+02:00": at(0, 1),
        "2024-01-01T00:00:01": None,
        "2024-01-01": None,
        "now": None,
    }
    assert evaluate_expression(spark, times.parse_count_time, expected) == list(
        expected.values()
    )


def test_utc_helpers_ignore_session_time_zone(spark):
    in_dst_overlap = datetime(2024, 11, 3, 9, 30, 0, 999_999, tzinfo=timezone.utc)
    in_dst_gap = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    timestamps = [in_dst_overlap, in_dst_gap, before_epoch]

    def evaluate(column_fn):
        return evaluate_expression(spark, column_fn, timestamps, "timestamp")

    assert evaluate(times.emission_time_text) == [
        "2024-11-03 09:30:00.999",
        "2024-03-10 02:30:00.000",
        "1969-12-31 23:59:59.000",
    ]
    assert evaluate(times.fetch_time_text)[:2] == [
        "2024-11-03T09:30:00Z",
        "2024-03-10T02:30:00Z",
    ]
    assert evaluate(times.hour_text) == [
        "2024-11-03T09",
        "2024-03-10T02",
        "1969-12-31T23",
    ]
    assert evaluate(times.utc_day) == [
        date(2024, 11, 3),
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]
    assert evaluate(lambda v: times.floor_time(v, times.HOUR)) == [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]


def test_with_parsed_json_accepts_only_a_single_complete_object(spark):
    # Synthetic payloads; the invalid ones are intentionally malformed.
    valid = ['{"a": "x"}', ' {"a": 5}\n', "{}", '{"a": 1, "a": "last"}']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": "cut',
        '[{"a": 1}]',
        "null",
        "5",
        '"text"',
        "",
        None,
    ]
    df = frame(spark, "n int, v string", list(enumerate(valid + invalid)))
    parsed = rows(
        with_parsed_json(df, "parsed", F.col("v"), "struct<a: string>"), "n", "parsed"
    )
    expected = [{"a": "x"}, {"a": "5"}, {"a": None}, {"a": "last"}] + [None] * len(
        invalid
    )
    assert [value for _, value in parsed] == expected


def test_get_json_type_distinguishes_quoted_from_unquoted_values(spark):
    values = [
        "5",
        5,
        -1.5e3,
        "true",
        True,
        None,
        "null",
        [1],
        "[1]",
        {"k": 'a":'},
        "{}",
        "",
        '\\"',
    ]
    documents = [json.dumps({"x": 'quote " and \\', "a": value}) for value in values]
    actual = evaluate_expression(
        spark,
        lambda v: get_json_type(parse_json_skeleton(v, "struct<a: string>")["a"]),
        documents,
    )
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
    }
    json_types |= {dict: "object", type(None): "null"}
    assert actual == [json_types[type(value)] for value in values]


def test_whole_number_accepts_only_32_bit_integers(spark):
    expected = {
        "28": 28,
        "-3": -3,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "28.7": None,
    }
    expected |= {"28.0": None, " 28": None, "n/a": None, "": None}
    assert evaluate_expression(spark, whole_number, expected) == list(expected.values())


def test_stable_ids_are_distinct_version_4_uuids(spark):
    ids = evaluate_expression(
        spark, stable_uuid, [str(number) for number in range(200)] + ["0"]
    )
    assert {uuid.UUID(value).version for value in ids} == {4}
    assert len(set(ids)) == 200 and ids[0] == ids[-1]


def test_window_config_defaults_watermark_delay_to_window_duration_and_rejects_gaps():
    assert Windowing(timedelta(minutes=5)).delay == timedelta(minutes=5)
    with pytest.raises(ValueError):
        Windowing(timedelta(minutes=1), timedelta(minutes=2))
