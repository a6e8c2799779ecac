import math
import random
import re
import zlib
from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namepulse.llm import jobs, quality_rules, text_features
from namepulse.llm.additive_model import AdditiveModel
from namepulse.llm.quality_classifier import QualityClassifier
from namepulse.llm.quality_rules import (
    Thresholds,
    with_binomial_cdf,
    with_quality_metrics,
)
from tests.llm.corpus import (
    generate_text,
    untouched,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents, 20% of them low quality, in two large strata and a tiny one."""
    rng, rows = random.Random(2), []
    for i in range(1200):
        text = generate_text(rng, rng.randint(60, 120))
        corrupted = [text.upper(), text.replace(" ", "## ")][i % 2]
        lang = "tiny" if i < 30 else rng.choice(["en", None])
        rows.append((i, corrupted if i % 5 == 1 else text, lang, int(i % 5 != 1)))
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    ).cache()


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(odd_docs, odd_rows):
    metrics_df = with_quality_metrics(with_conflicting_columns(odd_docs))
    rows = metrics_df.collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert (*actual, row.base_failed) == reference_quality_counts(
            row.text
        ) and untouched(row)
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (3, 200), (40, 1000), (7, 7)]
    df = spark.createDataFrame([*cases, (4800, 100_000)], "failures long, trials long")
    p_values = {row[:2]: row.p_value for row in with_binomial_cdf(df, 0.05).collect()}
    actual = [p_values[case] for case in cases]
    large_sample_p = p_values[4800, 100_000]
    expected = [
        sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert actual == pytest.approx(expected) and large_sample_p == pytest.approx(
        0.0018, abs=2e-4
    )


@pytest.mark.parametrize("broadcast_strata", [0, 100])
def test_cutoffs_apply_only_to_strata_with_enough_labels(
    labelled, workspace, monkeypatch, broadcast_strata
):
    monkeypatch.setattr(quality_rules, "BROADCAST_STRATA", broadcast_strata)
    metrics_df = workspace.save(
        with_quality_metrics(with_conflicting_columns(labelled))
    )
    labels_df = labelled.union(labelled.withColumn("quality", F.lit(None)))
    rows = (
        Thresholds.calibrate(metrics_df, labels_df, "lang")
        .apply(metrics_df, "lang")
        .collect()
    )
    assert len(rows) == 1200
    for row in rows:
        assert row.kept == (row.lang == "tiny" or row.quality == 1) and untouched(
            row, "kept", "level"
        )


def test_cutoffs_are_skipped_for_stratum_with_high_false_rejection_rate(
    labelled, workspace
):
    uppercase_df = labelled.filter("doc_id % 5 = 0 and doc_id < 500").withColumns(
        {
            "doc_id": F.col("doc_id") + 5000,
            "text": F.upper("text"),
            "lang": F.lit("loud"),
        }
    )
    docs_df = labelled.union(uppercase_df)
    metrics_df = workspace.save(with_quality_metrics(docs_df))
    thresholds = Thresholds.calibrate(metrics_df, docs_df, "lang")
    assert any(cutoffs["capitals"] < 100 for cutoffs in thresholds.cutoffs)
    assert all(
        row.kept
        for row in thresholds.apply(metrics_df, "lang")
        .filter("lang = 'loud'")
        .collect()
    )


def test_only_base_rules_apply_without_labels(spark, odd_docs, no_docs):
    metrics_df = with_quality_metrics(odd_docs.filter("n_chars < 9000 or text is null"))
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    thresholds = Thresholds.calibrate(metrics_df, labels_df, "lang")
    assert all(
        row.kept != row.base_failed
        for row in thresholds.apply(metrics_df, "lang").collect()
    )
    assert thresholds.apply(with_quality_metrics(no_docs), "lang").count() == 0


def test_additive_model_needs_pairwise_interactions_to_learn_xor():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    model = AdditiveModel.fit(features[:4000], labels[:4000], pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy(model) > 0.95
    assert accuracy(AdditiveModel.fit(features[:4000], labels[:4000], pairs=0)) < 0.6


def plain_features(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = [rb"\s", b"A-Z", b"0-9", b".?", b",;:", b"!"]
    char_classes += [rb"#*$%&|<>=+^~{}[\]\\/_@", rb"\x80-\xff"]
    ratios = [
        (sum(map(len, words)), words),
        (sum(len(word) <= 3 for word in words), words),
        (len(set(words)), words),
        (max(Counter(words).values(), default=0), words),
        (len(trigrams) - len(set(trigrams)), trigrams),
        (len(words), lines),
        (len(lines) - len(set(lines)), lines),
        *(
            (len(re.findall(b"[%s]" % char_class, data)), data)
            for char_class in char_classes
        ),
    ]
    return [
        math.log1p(len(words)),
        *(count / max(len(items), 1) for count, items in ratios),
    ]


def test_features_match_whole_word_reference(odd_rows):
    similar_urls = " ".join(
        f"https://news.example/{i:03d}/index.html" for i in range(100)
    )
    texts = [similar_urls, *(row[1] or "" for row in odd_rows)]
    actual = text_features.features(pa.array(texts, pa.binary()))
    assert np.allclose(actual, list(map(plain_features, texts)))


def test_quality_scores_match_reference_model_fit_on_training_folds(spark, data_dir):
    texts = dict(
        jobs.load(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    labels = (
        jobs.load(spark, data_dir, "labels").orderBy(F.xxhash64("doc_id")).collect()
    )
    train_rows = [row for row in labels if zlib.crc32(str(row.doc_id).encode()) % 5]

    def extract_features(doc_ids):
        return np.array(
            [plain_features(texts[doc_id]) for doc_id in doc_ids], np.float32
        )

    train_labels = np.array([row.quality == 1 for row in train_rows])
    model = AdditiveModel.fit(
        extract_features(row.doc_id for row in train_rows), train_labels
    )
    scored = jobs.quality_scores(spark, data_dir).collect()
    expected = model.probabilities(extract_features(row.doc_id for row in scored))
    assert len(scored) == len(texts) and np.allclose(
        [row.score for row in scored], expected
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)


def test_risk_controlled_rules_match_reference_calibration(spark, data_root):
    input_dir, metrics = str(data_root / "sf0.1"), {}
    is_good = dict(
        jobs.load(spark, input_dir, "labels").select("doc_id", "quality").collect()
    )
    for doc_id, text, lang, *_ in jobs.load(spark, input_dir, "documents").collect():
        words, chars, symbols, repeated_lines, repeated_words, failed = (
            reference_quality_counts(text)
        )
        lines = sum(bool(split_words(line)) for line in text.split("\n"))
        ratios = [
            (symbols, chars),
            (sum(map(str.isupper, text)), chars),
            (repeated_lines, lines),
        ]
        ratios += [(repeated_words, words), (chars, 25 * words)]
        if not failed:
            metrics[doc_id] = lang, np.array(
                [min(-(-100 * a // b), 100) for a, b in ratios]
            )
    labelled_ids = metrics.keys() & is_good.keys()
    train_ids = {i for i in labelled_ids if zlib.crc32(str(i).encode()) % 3 == 0}

    def select_cutoff(rule, penalty):
        values = [
            (metrics[i][1][rule], -penalty if is_good[i] else 1) for i in train_ids
        ]
        gains = {
            t: sum(gain for value, gain in values if value > t)
            for t in range(100, -1, -1)
        }
        best_cutoffs = [t for t in gains if gains[t] == max(gains.values()) > 0] or [
            100
        ]
        return best_cutoffs[len(best_cutoffs) // 2]

    cutoff_sets = [
        [select_cutoff(rule, penalty) for rule in range(5)] for penalty in (16, 4, 1)
    ]
    holdout = [metrics[i] for i in labelled_ids - train_ids if is_good[i]]
    strata = {lang for lang, _ in holdout}

    def meets_risk_bound(lang, cutoffs):
        rejected = [
            any(values > cutoffs) for doc_lang, values in holdout if doc_lang == lang
        ]
        n, terms = len(rejected), range(sum(rejected) + 1)
        return sum(
            math.comb(n, k) * 19 ** (n - k) for k in terms
        ) / 20**n <= 0.05 / len(strata)

    levels = Counter(
        s
        for s in strata
        for _ in takewhile(lambda c: meets_risk_bound(s, c), cutoff_sets)
    )
    kept_ids = {
        i
        for i, (s, values) in metrics.items()
        if all(values <= [100, *cutoff_sets][levels[s]])
    }
    actual = jobs.risk_controlled_rules(spark, input_dir).collect()
    assert {row.doc_id for row in actual if row.kept} == kept_ids < metrics.keys()
    assert all(
        row.level == levels[metrics[row.doc_id][0]]
        for row in actual
        if not row.base_failed
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"", b"AB ab ab\nAB ab ab\n", b"x", b" ", b"1 ##"]
    batch_features = text_features.features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([text_features.features(pa.array([t])) for t in texts]),
    )
    features_by_name = dict(zip(text_features.FEATURE_NAMES, batch_features[1]))
    expected = {"word_length": 2, "top_word_share": 4 / 6, "duplicate_line_share": 0.5}
    expected |= {
        "repeated_trigram_share": 0.25,
        "capital_share": 4 / 18,
        "space_share": 6 / 18,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    ) and not batch_features[0].any()


def test_classifier_predicts_holdout_labels_after_save_and_load(
    spark, labelled, odd_docs, tmp_path
):
    labels_df = labelled.filter("doc_id < 800").union(
        labelled.withColumn("quality", F.lit(None))
    )
    QualityClassifier.fit(labelled.union(labelled), labels_df, max_rows=500).save(
        spark, f"{tmp_path}/model"
    )
    classifier = QualityClassifier.load(spark, f"{tmp_path}/model")
    assert all(
        row.predicted == row.quality
        for row in classifier.score(labelled.filter("doc_id >= 800")).collect()
    )
    rows = classifier.score(with_conflicting_columns(odd_docs)).collect()
    assert all(0 < row.score < 1 and untouched(row, "score") for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1


def test_classifier_scores_default_to_one_half_without_labels(spark, odd_docs, no_docs):
    classifier = QualityClassifier.fit(
        odd_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {
        (row.score, row.predicted) for row in classifier.score(odd_docs).collect()
    } == {(0.5, 1)}
    assert classifier.score(no_docs).count() == 0
