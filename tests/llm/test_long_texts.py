"""Test that chunked text processing gives the same results regardless of chunk boundaries."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namepulse.llm import (
    bpe,
    jobs,
    pieces,
    ragged,
    simhash,
    suffix_dedup,
    text_features,
)
from tests.llm.corpus import to_multiset, untouched, with_conflicting_columns
from tests.llm.test_suffix_dedup import TEXTS_SCHEMA, expected, found

TEXT_FRAGMENTS = [
    "a",
    "B",
    "ab",
    "Éé",
    "漢",
    "12",
    "it's",
    "#!,.",
    "x" * 40,
    "<|endoftext|>",
    " ",
    " ",
    "\n",
]
texts = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "\r\n", "\t \n"]), max_size=60).map(
    "".join
)
text_batches = st.lists(texts, min_size=1, max_size=5)


def to_binary_array(values):
    return pa.array([value.encode() for value in values], pa.binary())


@given(texts, st.integers(1, 30))
def test_chunks_cover_text_and_split_at_first_whitespace_after_min_size(
    text, chunk_bytes
):
    data = text.encode()
    chunks = [
        data[slice(*bounds)]
        for bounds in ragged.iter_byte_ranges(
            np.frombuffer(data, np.uint8), chunk_bytes
        )
    ]
    assert b"".join(chunks) == data and all(chunk[:1].isspace() for chunk in chunks[1:])
    assert all(len(chunk) >= chunk_bytes for chunk in chunks[:-1])
    assert not any(
        bytes([byte]).isspace() for chunk in chunks for byte in chunk[chunk_bytes:]
    )


@settings(deadline=None)
@given(texts, st.integers(1, 30), st.integers(1, 5))
def test_chunked_simhash_matches_reference(text, chunk_bytes, shingle_size):
    words = text.encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    expected_hash = sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_PORTION_BYTES", chunk_bytes)
        assert (
            simhash._compute_simhash(
                np.frombuffer(text.encode(), np.uint8), shingle_size
            )
            % 2**64
            == expected_hash
        )


@settings(deadline=None)
@given(text_batches, st.integers(1, 80), st.integers(1, 9))
def test_chunked_features_match_unchunked(batch, chunk_bytes, trigram_batch_size):
    unchunked = text_features.features(to_binary_array(batch))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_features, "_PORTION_BYTES", chunk_bytes)
        patch.setattr(text_features, "_TRIGRAMS_AT_ONCE", trigram_batch_size)
        assert (
            text_features.features(to_binary_array(batch)).tolist()
            == unchunked.tolist()
        )


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.STORE_TOKENIZER])
@settings(max_examples=25, deadline=None)
@given(text_batches, st.integers(1, 30))
def test_chunked_encode_and_decode_match_reference_tokenizer(name, batch, chunk_size):
    definition = pieces.read_tokenizer_definition(pieces.tokenizer_file(name))
    codec = bpe._get_codec(definition)
    tokenizer = pieces.load(definition)
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "_PORTION_BYTES", chunk_size)
        patch.setattr(bpe, "_BATCH_BYTES", 60)
        patch.setattr(bpe, "_DECODED_AT_ONCE", chunk_size)
        ids = codec.encode(to_binary_array(batch))
        decoded = [value.decode() for value in codec.decode(ids).to_pylist()]
    assert ids.to_pylist() == expected_ids
    assert decoded == [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]


def test_chunked_token_id_digest_matches_unchunked(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_IDS_SPELLED_AT_ONCE", 3)
    docs = spark.createDataFrame(
        [(size, "a b c d e f g"[:size]) for size in range(14)], TEXTS_SCHEMA
    )
    for row in jobs.token_digests(docs.coalesce(1), keep_ids=True).collect():
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()
        )


def test_segmented_dedup_matches_brute_force_on_edge_cases(
    odd_docs, odd_rows, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "SEGMENT_BYTES", 130)
    rows = suffix_dedup.remove_duplicate_substrings(
        with_conflicting_columns(odd_docs)
    ).collect()
    assert found(rows) == to_multiset(expected(odd_rows, 50))
    assert all(untouched(row, "spans", "kept") for row in rows)


@pytest.mark.parametrize("size", [5, 37])
def test_dedup_handles_segment_boundaries_inside_multibyte_characters(
    spark, monkeypatch, size
):
    rng = random.Random(size)
    vocabulary = [
        "".join(rng.choices("aéä漢😀😁", k=rng.randint(1, 9))) for _ in range(60)
    ]
    rows = [
        (rng.randrange(40), "".join(rng.choices(vocabulary, k=rng.randint(0, 9))))
        for _ in range(60)
    ]
    docs = spark.createDataFrame(rows + rows[:9], TEXTS_SCHEMA)
    docs = docs.withColumn("tags", F.create_map(F.lit("id"), "doc_id"))
    unsegmented = suffix_dedup.remove_duplicate_substrings(
        docs, 9, whole_characters=True
    ).collect()
    monkeypatch.setattr(suffix_dedup, "SEGMENT_BYTES", size)
    segmented = suffix_dedup.remove_duplicate_substrings(
        docs, 9, whole_characters=True
    ).collect()
    assert found(segmented) == found(unsegmented) and all(
        row.tags == {"id": row.doc_id} for row in segmented
    )
