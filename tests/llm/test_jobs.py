"""Test the jobs and the pipeline on the stored tables against reference implementations."""

import base64
import hashlib
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from namepulse.llm import jobs
from namepulse.llm.pieces import tokenizer_file
from tests.llm.corpus import (
    to_multiset,
    find_near_duplicate_components,
    rank_of,
    mark_duplicate_bytes,
    reference_simhash,
    split_words,
)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return sorted((row["doc_id"], row["text"]) for row in table(small_dir, "documents"))


def test_suffix_array_dedup(spark, small_dir, texts):
    expected = []
    for (doc_id, _), (text, drop_mask) in zip(texts, mark_duplicate_bytes(texts)):
        retained = bytes(byte for byte, drop in zip(text, drop_mask) if not drop)
        expected.append(
            (
                doc_id,
                len(text),
                sum(drop_mask),
                (b"\0" + drop_mask).count(b"\0\1"),
                sha256(retained),
            )
        )
    assert to_multiset(
        jobs.suffix_array_dedup(spark, small_dir).collect()
    ) == to_multiset(expected)


def test_token_store_round_trip(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.STORE_TOKENIZER))
    encoded = [[*tokenizer.encode(text).ids, 0] for _, text in texts]
    expected = [
        (
            doc_id,
            start,
            len(ids),
            zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids)),
        )
        for (doc_id, _), ids, start in zip(
            texts, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert to_multiset(
        jobs.token_store_round_trip(spark, small_dir).collect()
    ) == to_multiset(expected)


def test_bpe_round_trip(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER))
    encoded = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts}
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert to_multiset(jobs.bpe_round_trip(spark, small_dir).collect()) == to_multiset(
        expected
    )


def test_warc_round_trip(spark, small_dir):
    first_page_ids, expected = {}, []
    for page_id, html in sorted(
        (row["page_id"], row["html"]) for row in table(small_dir, "pages")
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type = "revisit" if html in first_page_ids else "response"
        expected.append(
            (page_id, len(html.encode()), digest, record_type, first_page_ids.get(html))
        )
        first_page_ids.setdefault(html, page_id)
    assert to_multiset(jobs.warc_round_trip(spark, small_dir).collect()) == to_multiset(
        expected
    )


def test_simhash_groups(spark, small_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    components = find_near_duplicate_components(fingerprints.values())
    canonical_ids = {}
    expected = [
        (doc_id, f"{fp:016x}", canonical_ids.setdefault(components[fp], doc_id))
        for doc_id, fp in fingerprints.items()
    ]
    assert to_multiset(jobs.simhash_groups(spark, small_dir).collect()) == to_multiset(
        expected
    )


def test_quality_jobs_meet_recall_and_specificity_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in table(data_dir, "labels")}
    scored = jobs.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    held_out_preds = {row.doc_id: row.predicted for row in scored if row.held_out}
    rule_preds = {
        row.doc_id: row.kept
        for row in jobs.risk_controlled_rules(spark, data_dir).collect()
    }
    for preds, min_recall in ((held_out_preds, 0.98), (rule_preds, 0.9)):
        counts = Counter(
            (labels[doc_id], bool(pred))
            for doc_id, pred in preds.items()
            if doc_id in labels
        )
        assert counts[1, True] >= min_recall * (counts[1, True] + counts[1, False])
        assert counts[0, False] >= 0.7 * (counts[0, True] + counts[0, False])


def test_each_stage_transforms_previous_stage_output(spark, small_dir, monkeypatch):
    inputs = []
    expected_dtypes = jobs.load(spark, small_dir, "documents").dtypes

    def spy_on_stage(stage, spark, docs, data_dir):
        assert docs.drop("position").dtypes == expected_dtypes
        inputs.append(docs.collect())
        return stage(spark, docs, data_dir)

    stages = [
        (name, partial(spy_on_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus_pipeline.run(spark, small_dir).collect()
    raw, filtered, near_deduped, substring_deduped, mixed = (
        [row[:2] for row in rows] for rows in inputs
    )
    assert set(near_deduped) < set(filtered) < set(raw)
    components = find_near_duplicate_components(
        reference_simhash(text) for _, text in near_deduped
    )
    assert len(set(components.values())) == len(near_deduped)
    retained = (
        bytes(b for b, drop in zip(*pair) if not drop)
        for pair in mark_duplicate_bytes(near_deduped)
    )
    expected = {
        doc_id: text.decode(errors="ignore")
        for (doc_id, _), text in zip(near_deduped, retained)
        if text
    }
    assert dict(substring_deduped) == expected != dict(near_deduped)
    words_in, words_out = (
        Counter(doc_id for doc_id, text in rows for _ in split_words(text))
        for rows in (substring_deduped, mixed)
    )
    assert abs(words_in.total() - words_out.total()) <= 10 and all(
        words_out[doc_id] <= 3 * words_in[doc_id] for doc_id in words_out
    )
    assert all(text in expected[doc_id] for doc_id, text in mixed)
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER))
    expected_tokens = {
        row.position: (row.doc_id, tokenizer.encode(row.text).ids) for row in inputs[-1]
    }
    assert len(encoded) == len(expected_tokens) == len(mixed)
    assert {row.position: (row.doc_id, row.ids) for row in encoded} == expected_tokens


def test_each_stage_handles_empty_input(spark, small_dir, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, no_docs.withColumn("kept", F.lit("mine")), small_dir).collect()
            == []
        )


def test_each_stage_handles_edge_cases(spark, small_dir, odd_docs, odd_rows):
    docs = odd_docs.withColumns({"kept": F.lit("mine"), "predicted": F.lit(0)})
    filtered, near_deduped, substring_deduped, mixed, encoded = (
        stage(spark, docs, small_dir).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert filtered and all(
        count == odd_rows.count(row) for row, count in to_multiset(filtered).items()
    )

    components = find_near_duplicate_components(
        reference_simhash(row[1]) for row in odd_rows
    )
    canonical_ids = {}
    for doc_id, text, *_ in sorted(odd_rows, key=lambda row: rank_of(row[0])):
        canonical_ids.setdefault(components[reference_simhash(text)], doc_id)
    assert to_multiset(
        (components[reference_simhash(row.text)], row.doc_id) for row in near_deduped
    ) == to_multiset(canonical_ids.items())

    retained = (
        bytes(b for b, drop in zip(*pair) if not drop)
        for pair in mark_duplicate_bytes(odd_rows)
    )
    texts = [
        (row, text.decode(errors="ignore")) for row, text in zip(odd_rows, retained)
    ]
    expected = [
        (row[0], text, *row[2:4], len(text))
        for row, text in texts
        if text or not row[1]
    ]
    assert to_multiset(substring_deduped) == to_multiset(expected)

    assert mixed and all(
        split_words(row.text) and row.n_chars == len(row.text) for row in mixed
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER))
    expected = [(row[0], *tokenizer.encode(row[1] or "").ids) for row in odd_rows]
    assert to_multiset((row.doc_id, *row.ids) for row in encoded) == to_multiset(
        expected
    )
