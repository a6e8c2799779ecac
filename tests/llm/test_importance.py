"""Test importance resampling against a reference that materializes every n-gram."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namepulse.llm import histograms, importance, jobs
from tests.llm.corpus import to_multiset, rank_of, untouched, with_conflicting_columns

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def count_words_and_buckets(text, max_words=3, n_buckets=10_000):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    sizes = range(1, max_words + 1)
    ngrams = (
        words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
    )
    return len(words), Counter(
        zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams
    )


def reference_resampling(rows, target_texts, percent=5):
    doc_features = [(doc_id, *count_words_and_buckets(text)) for doc_id, text in rows]
    source, target = Counter(), Counter()
    for _, _, bucket_counts in doc_features:
        source.update(bucket_counts)
    for text in target_texts:
        target.update(count_words_and_buckets(text)[1])
    source_total = source.total() + 10_000
    target_total = target.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target[i] + 1) * source_total / ((source[i] + 1) * target_total)
            )
        )
        for i in range(10_000)
    ]
    results = []
    for doc_id, n_words, bucket_counts in doc_features:
        weight = sum(
            log_ratios[bucket] * count for bucket, count in bucket_counts.items()
        )
        key = f"42:{'' if doc_id is None else doc_id}"
        key_hash = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((key_hash + 0.5) / 2**32)))
        results.append(
            [doc_id, bucket_counts.total(), weight, weight + noise, None, n_words]
        )
    eligible = [row for row in results if row[5] >= 20]
    eligible.sort(key=lambda row: (-row[3], rank_of(row[0])))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return to_multiset(row[:5] for row in results)


def test_resampling_job_matches_reference(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    target_texts = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    result_df = jobs.benchmark_like_sample(spark, data_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    expected = reference_resampling(
        [(row["doc_id"], row["text"]) for row in docs], target_texts
    )
    assert to_multiset(result_df.collect()) == expected and any(
        row[4] for row in expected
    )


@pytest.mark.parametrize("percent", [70, 100])
def test_handles_edge_cases_ties_and_conflicting_columns(
    spark, odd_rows, odd_docs, many_tasks, percent
):
    texts = [None, "", odd_rows[5][1], "ÉCOLE École"]
    target_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = importance.resample(
        with_conflicting_columns(odd_docs), target_df, percent / 100
    ).collect()
    expected = reference_resampling([row[:2] for row in odd_rows], texts, percent)
    assert to_multiset([row[name] for name in COLUMNS] for row in actual) == expected
    assert all(untouched(row, "rank", "score") for row in actual)


def test_score_ties_are_broken_by_lowest_doc_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "gumbel_noise", lambda doc_id, seed: 0)
    docs = spark.createDataFrame(
        [(doc_id, "a") for doc_id in (7, None, -1, 3)], "doc_id long, text string"
    )
    result_df = importance.resample(docs, docs, 0.75, min_words=1).select(
        "doc_id", "rank"
    )
    assert dict(result_df.collect()) == {-1: 1, 3: 2, 7: 3, None: None}


def test_empty_tables(odd_rows, odd_docs, no_docs):
    assert importance.resample(no_docs, odd_docs).collect() == []
    result_df = importance.resample(odd_docs, no_docs).select(*COLUMNS)
    assert to_multiset(result_df.collect()) == reference_resampling(
        [row[:2] for row in odd_rows], []
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aB9 .\né漢😀", max_size=60)),
    st.integers(4, 40),
    st.integers(1, 4),
)
def test_ngrams_span_chunk_boundaries_but_not_documents(texts, chunk_bytes, max_words):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "STRETCH_BYTES", chunk_bytes)
        features = importance.HashedNgrams(max_words, 97)._measure(
            pa.array(texts, pa.binary())
        )
    for text, n_words, _, packed in zip(texts, *features, strict=True):
        actual = dict(zip(*histograms.unpack(packed)))
        assert (n_words, actual) == count_words_and_buckets(text, max_words, 97)


@settings(deadline=None)
@given(st.dictionaries(st.integers(0, 2**32 - 1), st.integers(1, 2**32 - 1)))
def test_histogram_pack_unpack_round_trip(counts):
    buckets = np.array(sorted(counts), np.int64)
    packed = histograms.pack(
        buckets, np.array([counts[bucket] for bucket in buckets], np.int64)
    )
    assert dict(zip(*histograms.unpack(packed))) == counts
