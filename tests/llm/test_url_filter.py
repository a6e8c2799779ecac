import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from namepulse.llm import jobs
from namepulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    MaskedUrlParts,
    Rule,
    UrlModel,
    _log_probabilities,
    classify_urls,
)
from tests.llm.corpus import to_multiset, untouched, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://badexample.com/en/x", "badexample.com", "/en/x", "com/", ALLOW),
        ("http://a.net/es/1\n2", "a.net", "/es/1\n2", "net/es/", BLOCK),
        (
            "x://É.NET/fr/" + "y" * 100_000,
            "É.net",
            "/fr/" + "y" * 100_000,
            "net/fr/",
            BLOCK,
        ),
        ("http://a.com?u=http://b.net/es/", "a.com", "", None, None),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, None),
        ("a.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ] * 2
    pages_df = spark.createDataFrame([(None, row[0]) for row in expected], PAGES_SCHEMA)
    pages_df = with_conflicting_columns(pages_df).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2)}
    )
    results = classify_urls(pages_df, jobs.URL_RULES).collect()
    actual = [(r.url, r.host, r.path, r.rule, r.rule and r.verdict) for r in results]
    assert to_multiset(actual) == to_multiset(expected)
    assert all(row.verdict in (ALLOW, BLOCK) and untouched(row) for row in results)


def test_model_classifies_unseen_hosts_with_calibrated_probabilities(spark):
    rng = random.Random(0)

    def make_page(is_spam, tld):
        stems = (
            "casino pills xxbet win4u" if is_spam else "library garden news math"
        ).split()
        host = f"{rng.choice(stems)}{rng.choice(stems)}.{tld}"
        return int(is_spam), f"http://{host}/{rng.randrange(999)}"

    train_rows = [
        make_page(i % 3 == 0, "bad" if i % 3 == 0 else "good") for i in range(900)
    ]
    pages_df = spark.createDataFrame(
        train_rows + [make_page(i % 2, "org") for i in range(200)], PAGES_SCHEMA
    )
    results = classify_urls(
        pages_df, [Rule(BLOCK, "bad"), Rule(ALLOW, "good")]
    ).collect()
    unseen = [row for row in results if row.rule is None]
    assert np.mean([(row.verdict == BLOCK) == row.page_id for row in unseen]) > 0.97
    assert (
        np.mean(
            [abs(row.reject_probability - row.page_id) for row in results if row.rule]
        )
        < 0.05
    )


def test_probabilities_sum_to_one_and_rare_contexts_back_off_to_suffix():
    counts = np.zeros((41, 41, 41), int)
    counts[2, 3, 4], counts[5, 3, 6] = 50, 2
    probs = np.exp(_log_probabilities(counts.ravel(), 2, min_context=3)).reshape(
        counts.shape
    )
    assert np.allclose(probs.sum(axis=2), 1, atol=1e-5)
    assert np.allclose(probs[5, 3], probs[7, 3])
    assert probs[2, 3, 4] > probs[7, 3, 4]


def test_model_blocks_nothing_without_enough_training_data(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a.net/es/"), (2, "http://a.org/es/")], PAGES_SCHEMA
    )
    assert [
        row.verdict for row in classify_urls(pages_df, jobs.URL_RULES).collect()
    ] == [BLOCK, ALLOW]
    assert classify_urls(pages_df.limit(0), []).count() == 0
    with pytest.raises(ValueError, match="order"):
        UrlModel.fit(pages_df, F.lit(True), order=9)


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    pages_df = spark.createDataFrame([(1, "http://a.org/xy")], PAGES_SCHEMA)
    for first, second in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
        rules = [Rule(first, "a.org"), Rule(second, "org", "/xy")]
        assert classify_urls(pages_df, rules).first().verdict == BLOCK


def test_masks_only_rule_parts_shared_across_hosts(spark):
    assert (
        MaskedUrlParts.from_rules([Rule(BLOCK, "casino.example")]) == MaskedUrlParts()
    )
    masked_parts = MaskedUrlParts.from_rules(
        [Rule(ALLOW, "org"), Rule(BLOCK, "a.com", "/x/y")]
    )
    expected = {
        "https://m.a.com:80/x/y.z/rest.html?u=b.net/c": b"m.a/rest.html?u=b.net/c",
        "http://a.com/x?to=/y/z": b"a?to=/y/z",
        "http://localhost#/x": b"localhost#/x",
        "": b"",
        None: b"",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", masked_parts.spelling("url")).collect()) == expected
    )


def test_model_does_not_generalize_rules_to_partial_matches(spark):
    rng = random.Random(1)

    def make_page():
        host = "".join(rng.choices("abcdefgh", k=6)) + rng.choice([".com", ".org"])
        return (
            None,
            f"http://{host}/{rng.choice(['en', 'en', 'en', 'de'])}/{rng.randrange(999)}",
        )

    pages_df = spark.createDataFrame([make_page() for _ in range(12_000)], PAGES_SCHEMA)
    results = classify_urls(
        pages_df, [Rule(ALLOW, "com"), Rule(BLOCK, "com", "/en/")]
    ).collect()
    partial_matches = [
        row for row in results if row.rule is None and row.path.startswith("/en/")
    ]
    assert np.mean([row.verdict == BLOCK for row in partial_matches]) < 0.1


def strip_url(url):
    """Remove the scheme, top-level domain and first path segment from a URL."""
    host, path, rest = re.fullmatch(
        r"(?:\w+://)?([^/?#]*)([^?#]*)(.*)", url, re.DOTALL
    ).groups()
    return "/".join([host.rsplit(".", 1)[0], *path.split("/")[2:]]) + rest


def extract_transitions(url):
    """Return (three-character context, next symbol) pairs. ``^`` marks both start and end."""
    normalized = re.sub(rb"\d", b"0", strip_url(url).encode().lower())
    text = b"^^^" + re.sub(rb"[^a-z0./\-_?=&%#:@~]", b"*", normalized) + b"^"
    return [(text[i - 3 : i], text[i]) for i in range(3, len(text))]


def reference_markov_model(urls):
    transition_counts = defaultdict(Counter)
    for context, symbol in (pair for url in urls for pair in extract_transitions(url)):
        for start in range(4):
            transition_counts[context[start:]][symbol] += 1

    def log_probability(context, symbol):
        prob = 1 / 41
        for counts in (transition_counts[context[start:]] for start in (3, 2, 1, 0)):
            if counts.total() >= 3:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    return lambda url: np.mean(
        [log_probability(*pair) for pair in extract_transitions(url)]
    )


def test_url_verdicts_match_reference_and_are_calibrated_on_holdout_hosts(
    spark, data_root
):
    input_dir = str(data_root / "sf0.1")
    urls = dict(jobs.load(spark, input_dir, "pages").select("page_id", "url").collect())
    results = jobs.url_verdicts(spark, input_dir).collect()
    expected = {}
    for fold in (0, 1):
        fold_ids = {
            row.page_id for row in results if zlib.crc32(row.host.encode()) % 2 == fold
        }
        train_rows = [
            row for row in results if row.rule and row.page_id not in fold_ids
        ]
        allow_model, block_model = (
            reference_markov_model(
                urls[row.page_id] for row in train_rows if row.verdict == verdict
            )
            for verdict in (ALLOW, BLOCK)
        )
        expected |= {
            page_id: block_model(urls[page_id]) - allow_model(urls[page_id])
            for page_id in fold_ids
        }
    assert {row.page_id: row.log_ratio for row in results} == pytest.approx(
        expected, abs=1e-5
    )
    holdout = [row for row in results if row.rule]
    allow_scores = sorted(
        (row.log_ratio for row in holdout if row.verdict == ALLOW), reverse=True
    )
    cutoff = (round(allow_scores[len(allow_scores) // 20] * 256) + 0.5) / 256
    for row in results:
        should_block = row.reject_probability > 0.5 and row.log_ratio > cutoff
        assert row.rule or (row.verdict == BLOCK) == should_block
    residuals = [row.reject_probability - (row.verdict == BLOCK) for row in holdout]
    assert abs(np.mean(residuals)) < 0.02
