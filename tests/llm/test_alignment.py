"""Test cross-tokenizer alignment against a reference that tokenizes each text without chunking."""

import hashlib
from collections import Counter
from functools import cache, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from namepulse.llm import alignment, jobs
from namepulse.llm.alignment import Alignment
from namepulse.llm.fragments import Fragment, Run, align_ranges
from namepulse.llm.pieces import tokenizer_file
from namepulse.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    untouched,
    with_conflicting_columns,
)

COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
EDGE_CASE_FRAGMENTS = [
    "the",
    "ing",
    "'s",
    " ",
    "  ",
    "\n",
    "\r",
    ";",
    ".",
    "\t",
    "é",
    "漢",
    "😀",
    "12",
    "\xa0",
]
EDGE_CASE_FRAGMENTS += [" ", "　", "\x85", "\x1c", "<s>", "<|endoftext|>", "<0x41>"]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_file(jobs.ALIGNED_TOKENIZERS[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=tokenizer_file(jobs.ALIGNED_TOKENIZERS[1])
    )


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(*map(tokenizer_file, jobs.ALIGNED_TOKENIZERS))


def reference_groups(text):
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    # Each character of a byte-level token represents one byte.
    a_ends = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_ends = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    return [
        [
            [ends[pos] for pos in range(start + 1, stop + 1) if pos in ends]
            for ends in (a_ends, b_ends)
        ]
        for start, stop in pairwise([0, *sorted(a_ends.keys() & b_ends.keys())])
    ]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_summary(rows):
    documents = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in documents for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    summaries = [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            hashlib.sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups in documents
    ]
    token_map = [
        (*link, count, count == max_counts[link[1]]) for link, count in counts.items()
    ]
    return to_multiset(summaries), to_multiset(token_map)


def test_alignment_job_matches_reference(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    result_df = jobs.tokenizer_alignment(spark, data_dir)
    assert result_df.columns == COLUMNS
    assert (
        to_multiset(result_df.collect())
        == reference_summary((r["doc_id"], r["text"]) for r in rows)[0]
    )


@pytest.mark.parametrize("chunk_bytes, fan_in", [(2**15, 32), (97, 8), (2**30, 2)])
def test_edge_cases_match_reference_for_any_chunk_size_and_fan_in(
    spark, pair, odd_rows, many_tasks, chunk_bytes, fan_in
):
    extra_texts = ["a▁b", odd_rows[14][1][:50_000] + " ▁ ", " "]
    rows = odd_rows + [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(extra_texts)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "n_a", F.lit("mine")
    )
    summary = Alignment.of(
        with_conflicting_columns(docs), pair, chunk_bytes, fan_in
    ).summarize()
    actual = summary.documents().collect()
    expected_docs, expected_token_map = reference_summary(row[:2] for row in rows)
    assert (
        to_multiset([row[name] for name in COLUMNS] for row in actual) == expected_docs
    )
    assert to_multiset(summary.token_map().collect()) == expected_token_map
    assert all(map(untouched, actual))


def test_concatenated_runs_match_reference_groups(spark, pair):
    texts = {
        1: "unbelievably long words, 漢字 and 😀 " * 9,
        2: "short",
        3: "marked ▁ " * 9,
        4: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    runs = (
        Alignment.of(docs, pair, 7, 3, keep=["doc_id"])
        .runs()
        .orderBy("stop_byte")
        .collect()
    )
    for doc_id, text in texts.items():
        doc_runs = [run.groups for run in runs if run.doc_id == doc_id]
        assert ";".join(doc_runs) == written(reference_groups(text)) and (
            len(doc_runs) > 20
        ) == (doc_id == 1)


def test_invalid_utf8_yields_no_tokens_and_empty_input_yields_no_rows(
    spark, pair, no_docs
):
    # These bytes are intentionally invalid UTF-8.
    texts = F.explode(F.array(F.lit(b"a \xff"), F.lit(b"long \xff" * 9))).alias("raw")
    invalid_df = (
        spark.range(1).select(texts).select(F.col("raw").cast("string").alias("text"))
    )
    actual = (
        Alignment.of(invalid_df, pair, 16, keep=[]).summarize().documents().collect()
    )
    assert list(map(tuple, actual)) == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert Alignment.of(no_docs, pair).summarize().documents().collect() == []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=25),
    st.integers(1, 9),
    st.randoms(),
)
def test_fragment_merge_is_associative_and_matches_reference(
    pair, parts, chunk_bytes, rng
):
    text = "".join(parts)
    data = np.frombuffer(f" {text}".encode(), np.uint8)
    origins, starts, stops, ends = np.array(
        list(alignment._iter_chunk_ranges(data, pair, chunk_bytes))
    ).T
    context_windows = pa.array(
        [data[origin:end].tobytes() for origin, end in zip(origins, ends)]
    )
    fragments, runs = map(
        list, zip(*align_ranges(pair, context_windows, origins, starts, stops))
    )
    left_fold = reduce(Fragment.__add__, fragments, Fragment()) + Fragment()
    while len(fragments) > 1:
        i = rng.randrange(len(fragments) - 1)
        fragments[i : i + 2] = [fragments[i] + fragments[i + 1]]
    assert fragments == [left_fold] and not (left_fold.prefix.a or left_fold.suffix.a)
    runs += [Run.of_group(group, pair) for group in left_fold.closed]
    actual = b";".join(run.groups for run in sorted(runs) if run.n_groups)
    assert actual.decode() == written(reference_groups(text))
