"""Test language identification against a reference backoff model and on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from namepulse.llm import jobs, language_id
from namepulse.llm.language_id import LanguageModel
from namepulse.operators import skew
from tests.llm.corpus import untouched, with_conflicting_columns


def split_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]{0,31}", (text or "").lower())


def extract_terms(word, order):
    padded = f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


class ReferenceModel:
    def __init__(self, examples):
        self.counts = [defaultdict(Counter) for _ in range(5)]
        self.totals = [Counter() for _ in range(5)]
        word_counts = Counter(
            (word, lang)
            for text, lang in examples
            if lang
            for word in split_words(text)
        )
        for (word, lang), count in word_counts.items():
            for order in range(5):
                for term in extract_terms(word, order):
                    self.counts[order][term][lang] += count
                    self.totals[order][lang] += count
        self.languages = sorted(
            self.totals[0], key=lambda lang: (-self.totals[0][lang], lang)
        )

    def evidence(self, word, lang):
        for order in (0, 4, 3, 2, 1):
            known_terms = [
                t
                for t in extract_terms(word, order)
                if t in self.counts[order] and t != " "
            ]
            if known_terms:
                unseen_prob = 0.5 / self.totals[order].total()
                counts = (self.counts[order][term][lang] for term in known_terms)
                probs = (count / self.totals[order][lang] for count in counts if count)
                return sum(
                    round(1000 * math.log(prob / unseen_prob)) for prob in probs
                ) // len(known_terms)
        return 0

    def predict(self, text):
        word_counts = Counter(split_words(text))
        if not word_counts or not self.languages:
            return "und", 0.0
        scores = [
            sum(
                count * self.evidence(word, lang) for word, count in word_counts.items()
            )
            for lang in self.languages
        ]
        normalizer = sum(
            math.exp((score - max(scores)) / 1000 / word_counts.total() ** 0.5)
            for score in scores
        )
        return self.languages[scores.index(max(scores))], pytest.approx(1 / normalizer)


@pytest.fixture(scope="module")
def stored(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return LanguageModel.fit(jobs.load(spark, small_dir, "documents"))


@pytest.fixture(scope="module")
def plain(stored):
    return ReferenceModel([(row["text"], row["lang"]) for row in stored])


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_job_matches_reference_trained_without_held_out_rows(spark, small_dir, stored):
    reference = ReferenceModel(
        [(r["text"], r["lang"]) for r in stored if not is_held_out(r["doc_id"])]
    )
    actual = sorted(map(tuple, jobs.predicted_languages(spark, small_dir).collect()))
    texts = sorted((row["doc_id"], row["text"]) for row in stored)
    assert actual == [
        (doc_id, is_held_out(doc_id), *reference.predict(text))
        for doc_id, text in texts
    ]


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    labels_df = jobs.load(spark, data_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        jobs.predicted_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    classified = [row for row in held_out_df.collect() if row.lang_pred != "und"]
    assert len(classified) > 300
    assert sum(row.lang == row.lang_pred for row in classified) >= 0.97 * len(
        classified
    )


@pytest.mark.parametrize("cells, hot_rows", [(2**20, 10**6), (200, 10**6), (0, 500)])
def test_broadcast_and_join_lookups_match_reference_on_edge_cases(
    model, plain, odd_rows, odd_docs, monkeypatch, cells, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    actual = model.predict(
        with_conflicting_columns(odd_docs), broadcast_cells=cells
    ).collect()
    assert Counter(tuple(row[:5]) for row in actual) == Counter(odd_rows)
    assert all((row.lang_pred, row.score) == plain.predict(row.text) for row in actual)
    assert all(untouched(row, "score") for row in actual)


def test_unseen_words_back_off_and_unseen_scripts_tie(spark, tmp_path):
    training = [
        ("abab abab cdcd", "xx"),
        ("zyzy", "yy"),
        ("1234", "digits"),
        ("qqq", None),
    ]
    fitted = LanguageModel.fit(
        spark.createDataFrame(training, "text string, lang string")
    )
    fitted.save(str(tmp_path / "model"))
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    expected = {
        "ZYZY": "yy",
        "zyzyzy": "yy",
        "mzym": "yy",
        "mzm": "yy",
        "dab": "xx",
        "42 !": "und",
    }
    docs = spark.createDataFrame(
        [(text,) for text in [*expected, "qqq"]], "text string"
    )
    actual = {
        row.text: (row.lang_pred, row.score) for row in model.predict(docs).collect()
    }
    assert model.languages == ("xx", "yy") and actual.pop("qqq") == ("xx", 0.5)
    assert {text: prediction[0] for text, prediction in actual.items()} == expected


def test_empty_tables(model, odd_rows, odd_docs, no_docs):
    assert model.predict(no_docs).collect() == []
    actual = LanguageModel.fit(no_docs).predict(odd_docs, keep=[]).collect()
    assert list(map(tuple, actual)) == [("und", 0.0)] * len(odd_rows)


def test_predict_ignores_invalid_utf8_bytes(spark, model, plain):
    # These bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.lit(b"der die \xff und").cast("string").alias("text")
    )
    assert tuple(model.predict(invalid_df, keep=[]).first()) == plain.predict(
        "der die und"
    )


def test_chunked_word_counts_match_reference(odd_rows, monkeypatch):
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", 1000)
    texts = [row[1] or "" for row in odd_rows]
    actual = Counter()
    chunks = language_id._count_words(
        pa.array(texts, pa.binary()), np.arange(len(texts))
    )
    for words, row_indices, word_indices, counts in chunks:
        actual.update(
            dict(zip(zip(row_indices, words.take(word_indices).to_pylist()), counts))
        )
    assert actual == Counter(
        (i, word) for i, text in enumerate(texts) for word in split_words(text)
    )
