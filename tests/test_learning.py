"""Tests for the trained entity recognizers, evaluated on held-out texts."""

import json
import shutil
import tracemalloc
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from namepulse.models import capitalized_runs
from namepulse.operators import chain_model, tagger
from namepulse.operators.chain_training import fit_weights, compute_gradient
from namepulse.operators.count_messages import decode_counts
from namepulse.operators.recognizer import ModelExtractor
from namepulse.operators.token_features import NUM_FEATURE_ROWS, FEATURES, with_tokens
from namepulse.plans import counting, learning
from namepulse.settings import COUNTS_TOPIC, ENTITY_TYPES, RUNNING_COUNTS_TOPIC
from namepulse.sources.tables import load
from namepulse.sources.topics import FolderBroker
from namepulse.sources.workspace import Workspace
from namepulse.streaming.counting import extract_message_mentions, start_counting
from namepulse.streaming.running import start_running_counts
from tests.helpers import (
    RestartHarness,
    make_article_message,
    at,
    frame,
    get_physical_plan,
    rows,
    write_tables,
)

TEXTS_SCHEMA = "id bigint, content string"


def f1(predicted, expected):
    return 2 * len(predicted & expected) / (len(predicted) + len(expected))


def measure_peak_memory_mb(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def tokenize_texts(spark, *contents):
    texts_df = frame(spark, TEXTS_SCHEMA, enumerate(contents))
    return with_tokens(texts_df, F.col("content")).toArrow()["tokens"].combine_chunks()


@pytest.fixture(scope="module")
def held_out(data_dir):
    texts = pq.read_table(f"{data_dir}/annotated_texts.parquet").to_pylist()
    return [
        text for text in texts if text["text_id"] % 5 == 0 and text["spans"] is not None
    ]


@pytest.fixture(scope="module")
def held_out_names(held_out):
    return {
        (text["text_id"], span["start_pos"], span["end_pos"], span["label"])
        for text in held_out
        for span in text["spans"]
        if span["label"] in ENTITY_TYPES
    }


@pytest.fixture(scope="module")
def model_path(spark, data_dir):
    workspace = Workspace(spark, "test-model")
    examples_df = tagger.build_examples_from_offsets(
        load(spark, data_dir, "annotated_texts")
    )
    tagger.Tagger.fit(examples_df, workspace).save(workspace.path("model"))
    return workspace.path("model")


def test_tagger_learns_long_and_lowercase_entities(spark, workspace):
    long_name = "Royal Bank\tof the Upper and Lower St. Kitts Harbour Inc."
    entities = [(long_name, "ORG"), ("skaran trisbrae", "PERSON"), ("İzmir", "GPE")]
    annotated = [
        (n, f"📈 {n:03d} visits by {name} today", [(16, 16 + len(name), label)])
        for n, (name, label) in enumerate(entities * 20)
    ]
    examples_df = tagger.build_examples_from_offsets(
        frame(spark, "annotated_texts", annotated)
    )
    model = tagger.Tagger.fit(examples_df, workspace)
    texts_df = frame(
        spark,
        TEXTS_SCHEMA,
        [(n, f"📈 999 visits by {name} today") for n, (name, _) in enumerate(entities)],
    )
    expected = [
        (n, 16, 16 + len(name), name, label) for n, (name, label) in enumerate(entities)
    ]
    assert rows(model.spans(texts_df, "id")) == expected


def test_mentions_deduplicate_spans_without_shuffle(spark, held_out, model_path):
    model = tagger.Tagger.load(model_path)
    texts_df = frame(
        spark,
        TEXTS_SCHEMA,
        [(text["text_id"], f"{text['content']} " * 2) for text in held_out],
    )
    spans = rows(model.spans(texts_df, "id"), "id", "span_text", "entity_type")
    mentions = {
        (text_id, " ".join(text.split()).title(), label)
        for text_id, text, label in spans
    }
    assert rows(model.mentions(texts_df)) == sorted(mentions) and len(mentions) < len(
        spans
    )
    assert "Exchange" not in get_physical_plan(model.mentions(texts_df))


def test_tagger_streams_count_labelled_entities_including_late_messages(
    spark, tmp_path, held_out, model_path
):
    model = tagger.Tagger.load(model_path)
    texts = [t for t in held_out if t["content"].strip()]
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    start_query = partial(
        start_counting, extractor=model, broker=broker, max_chars=None
    )
    windowed_job = RestartHarness(
        spark, tmp_path / "windows", "article_messages", start_query
    )
    sentence = "Regulators fined Quorvand Capital $5 million over costly audits."
    # Advance the watermark past the texts' event time, but keep the window starting there open.
    windowed_job.deliver([make_article_message(0, sentence, at(3, 30))])
    windowed_job.deliver(
        [
            make_article_message(n, text["content"], at(0))
            for n, text in enumerate(texts)
        ]
    )
    windowed_job.deliver([make_article_message(0, sentence, at(30))])
    counts_df = decode_counts(broker.read(COUNTS_TOPIC)).filter(
        F.col("window_start") == F.lit(at(0))
    )
    expected = {
        (
            " ".join(
                text["content"][span["start_pos"] : span["end_pos"]].split()
            ).title(),
            span["label"],
        )
        for text in texts
        for span in text["spans"]
        if span["label"] in ENTITY_TYPES
    }
    assert f1(set(rows(counts_df, "entity", "entity_type")), expected) >= 0.85
    start_query = partial(start_running_counts, extractor=model, broker=broker)
    running_counts_job = RestartHarness(
        spark, tmp_path / "running", "article_messages", start_query
    )
    running_counts_job.deliver(
        [make_article_message(0, f"{sentence} {sentence}", at(0))]
    )
    assert [
        json.loads(row[0])["count"]
        for row in rows(broker.read(RUNNING_COUNTS_TOPIC), "payload")
    ] == [1]


def test_tagger_finds_held_out_entities(spark, data_dir, held_out_names):
    spans = rows(learning.train_entity_tagger(spark, data_dir))
    assert f1(set(spans), held_out_names) >= 0.85
    assert all(
        prev[0] != curr[0] or prev[2] <= curr[1] for prev, curr in zip(spans, spans[1:])
    )


def test_type_classifier_labels_held_out_entities(
    spark, data_dir, held_out, held_out_names
):
    content_by_id = {text["text_id"]: text["content"] for text in held_out}
    predicted = rows(learning.classify_entity_types(spark, data_dir))
    assert [row[:3] for row in predicted] == sorted(
        {span[:3] for span in held_out_names}
    )
    assert all(
        content_by_id[text_id][start:end] == span_text and 0 <= probability <= 1
        for text_id, start, end, span_text, _, probability in predicted
    )
    assert (
        sum((*row[:3], row[4]) in held_out_names for row in predicted) / len(predicted)
        >= 0.88
    )


def test_distilled_tagger_agrees_with_teacher_on_held_out_source(spark, data_dir):
    articles = pq.read_table(f"{data_dir}/articles.parquet").to_pylist()
    held_out_ids = {
        row["event_id"] for row in articles if row["source"] == "tidingsapi"
    }
    teacher_outputs = pq.read_table(f"{data_dir}/model_outputs.parquet").to_pylist()
    teacher_outputs = [
        row
        for row in teacher_outputs
        if row["failure"] is None and row["event_id"] in held_out_ids
    ]
    expected = {
        (row["event_id"], " ".join(span["span_text"].split()).title(), span["label"])
        for row in teacher_outputs
        for span in row["spans"]
        if span["label"] in ENTITY_TYPES and (span["span_text"] or "").strip()
    }
    predicted = [row[:3] for row in rows(learning.distill_recognizer(spark, data_dir))]
    assert (
        len(predicted) == len(set(predicted))
        and {row[0] for row in predicted} <= held_out_ids
    )
    labelled_ids = {row["event_id"] for row in teacher_outputs}
    assert f1({row for row in predicted if row[0] in labelled_ids}, expected) >= 0.78


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    tables = {
        name: pq.read_table(input_dir / f"{name}.parquet").to_pylist()
        for name in ("annotated_texts", "articles", "model_outputs")
    }
    held_out_ids = {
        row["event_id"] for row in tables["articles"] if row["source"] == "tidingsapi"
    }
    held_out_rows = [
        text for text in tables["annotated_texts"] if text["text_id"] % 5 == 0
    ]
    held_out_rows += [
        row for row in tables["model_outputs"] if row["event_id"] in held_out_ids
    ]
    for row in held_out_rows:
        row["spans"] = row["spans"] and []
    masked_dir = write_tables(tmp_path, **tables)
    for job in (learning.train_entity_tagger, learning.distill_recognizer):
        assert rows(job(spark, masked_dir)) == rows(job(spark, str(input_dir))) != []


def test_tagger_handles_edge_cases_and_long_texts_without_truncation(spark, model_path):
    sentence = "Regulators fined Quorvand Capital $5 million over costly audits. "
    texts = [
        (1, sentence * 300),
        (2, ""),
        (3, " \n"),
        (4, "?!"),
        (5, None),
        (6, "A" * 5000),
        (7, sentence),
    ]
    spans = rows(
        tagger.Tagger.load(model_path).spans(frame(spark, TEXTS_SCHEMA, texts), "id")
    )
    assert (7, 17, 33, "Quorvand Capital", "ORG") in spans
    assert sum(row[0] == 1 and row[3] == "Quorvand Capital" for row in spans) == 300
    assert not {row[0] for row in spans} & {2, 3, 4, 5}


def test_type_classifier_accepts_spans_not_aligned_to_tokens(spark, workspace):
    schema = "content string, start_pos int, end_pos int, entity_type string"
    train_spans = [
        ("in Oslo now", 3, 7, "GPE"),
        ("the Zip 9 sold", 4, 9, "PRODUCT"),
    ] * 3
    model = tagger.TypeClassifier.fit(frame(spark, schema, train_spans), workspace)
    test_spans = [
        ("in Rome now", 3, 7, None),
        ("the Pod 5 sold", 4, 9, None),
        ("a - b", 1, 4, None),
        ("word", 1, 3, None),
    ]
    predicted = dict(
        rows(
            model.predict(frame(spark, schema, test_spans)),
            "span_text",
            "predicted_type",
        )
    )
    assert (predicted["Rome"], predicted["Pod 5"]) == ("GPE", "PRODUCT")
    assert {predicted[" - "], predicted["or"]} <= set(ENTITY_TYPES)


def test_pretrained_stream_counts_each_entity_once_per_message(
    spark, data_root, model_path
):
    input_dir = str(data_root / "sf0.001")
    actual = rows(
        learning.count_entities_pretrained_stream(spark, input_dir, model_path)
    )
    messages_df = load(spark, input_dir, "article_messages")
    mentions_df = extract_message_mentions(messages_df, tagger.Tagger.load(model_path))
    distinct_mentions = set(
        rows(
            mentions_df,
            "message_id",
            F.unix_seconds("fetched_at"),
            "entity",
            "entity_type",
        )
    )
    watermark = max(row[1] for row in distinct_mentions) - 120
    window_counts = Counter(
        (ts // 60 * 60 - offset, *entity)
        for _, ts, *entity in distinct_mentions
        for offset in (0, 60)
    )
    expected = {
        key: count for key, count in window_counts.items() if key[0] + 120 <= watermark
    }
    assert (
        expected
        and {(row[0].timestamp(), *row[2:4]): row[4] for row in actual} == expected
    )


def test_pretrained_stream_agrees_with_gazetteer_and_finds_unlisted_entities(
    spark, data_dir, model_path
):
    tagger_counts, gazetteer_counts = (
        Counter({row[:4]: row[4] for row in rows(counts_df)})
        for counts_df in (
            learning.count_entities_pretrained_stream(spark, data_dir, model_path),
            counting.count_entities_stream(spark, data_dir),
        )
    )
    assert (
        2
        * (tagger_counts & gazetteer_counts).total()
        / (tagger_counts.total() + gazetteer_counts.total())
        >= 0.68
    )
    known_entities = {key[2] for key in gazetteer_counts}
    assert (
        sum(n for key, n in tagger_counts.items() if key[2] not in known_entities)
        > 0.05 * tagger_counts.total()
    )


def test_weights_are_independent_of_partition_count(
    spark, data_dir, workspace, many_tasks
):
    examples_df = tagger.build_examples_from_offsets(
        load(spark, data_dir, "annotated_texts")
    )
    parallel_weights = fit_weights(examples_df, workspace, rounds=3)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    assert parallel_weights.any() and np.array_equal(
        parallel_weights, fit_weights(examples_df, workspace, rounds=3)
    )


def test_gradient_matches_brute_force_over_all_label_sequences(spark):
    texts = [
        (0, "in Nord Bank", [(3, 12, "ORG")]),
        (1, "Oslo!", [(0, 4, "GPE")]),
        (2, " ", []),
    ]
    tokenized_df = with_tokens(frame(spark, "annotated_texts", texts), F.col("content"))
    weights = np.random.default_rng(0).normal(
        0, 0.2, (chain_model.NUM_WEIGHT_ROWS, chain_model.NUM_LABELS)
    )
    expected = np.zeros_like(weights)
    text_features = rows(tokenized_df, "text_id", "tokens.features")
    for true_labels, (_, features) in zip([(0, 1, 2), (5, 0)], text_features):

        def get_weight_indices(labels, features=features):
            emissions = zip(features, np.repeat(labels, len(FEATURES)))
            transitions = (
                (NUM_FEATURE_ROWS + prev, curr)
                for prev, curr in zip(labels, labels[1:])
            )
            return tuple(np.array([*emissions, *transitions]).T)

        # A nonzero even label continues an entity, so it can only follow a label of the same type.
        valid_sequences = [
            labels
            for labels in product(
                range(chain_model.NUM_LABELS), repeat=len(true_labels)
            )
            if all(
                curr % 2 or not curr or curr - prev in (0, 1)
                for prev, curr in zip((0, *labels), labels)
            )
        ]
        exp_scores = np.exp(
            [weights[get_weight_indices(labels)].sum() for labels in valid_sequences]
        )
        for labels, probability in zip(valid_sequences, exp_scores / exp_scores.sum()):
            np.add.at(
                expected,
                get_weight_indices(labels),
                (labels == true_labels) - probability,
            )
    actual = compute_gradient(tokenized_df.select("tokens", "spans"), weights)
    assert np.abs(actual - expected).max() < 0.05 and np.abs(expected).max() > 0.9


def test_full_batch_gradient_stays_within_task_memory_limit(spark, monkeypatch):
    records = [(0, "shares of Nord Bank rose again. " * 8, [(10, 19, "ORG")])]
    single_row_df = with_tokens(
        frame(spark, "annotated_texts", records), F.col("content")
    )
    replicated_df = single_row_df.select(
        "tokens", "spans", F.explode(F.sequence(F.lit(1), F.lit(8192)))
    )
    weights = np.zeros(
        (chain_model.NUM_WEIGHT_ROWS, chain_model.NUM_LABELS), np.float32
    )
    expected = 8192 * compute_gradient(single_row_df.select("tokens", "spans"), weights)
    original_map_in_arrow = type(single_row_df).mapInArrow

    def map_with_memory_check(self, func, schema):
        def check_peak_memory(batches):
            tracemalloc.start()
            yield from func(batches)
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            assert peak_bytes < 350 * 2**20

        return original_map_in_arrow(self, check_peak_memory, schema)

    monkeypatch.setattr(type(single_row_df), "mapInArrow", map_with_memory_check)
    actual = compute_gradient(replicated_df.select("tokens", "spans"), weights)
    assert expected.any() and np.array_equal(actual, expected)


@pytest.mark.parametrize(
    "damage", ["empty folder", "no weights", "other weights", "other layout"]
)
def test_incomplete_or_corrupt_model_fails_job(
    spark, data_dir, tmp_path, model_path, damage
):
    if damage != "empty folder":
        ignore_checksums = shutil.ignore_patterns("*.crc")
        shutil.copytree(
            model_path, tmp_path, dirs_exist_ok=True, ignore=ignore_checksums
        )
        weights_path = min(tmp_path.glob("*.parquet"))
        manifest_path = tmp_path / "_manifest.json"
    if damage == "no weights":
        weights_path.unlink()
    elif damage == "other weights":
        table = pq.read_table(weights_path)
        pq.write_table(
            table.set_column(1, "weights", table["weights"][::-1]), weights_path
        )
    elif damage == "other layout":
        manifest_path.write_text(
            manifest_path.read_text().replace("ending2", "ending5")
        )
    with pytest.raises(tagger.InvalidModelError):
        learning.count_entities_pretrained_stream(spark, data_dir, str(tmp_path))


def test_invalid_utf8_fails_only_affected_row(spark, model_path):
    sentence = b"Regulators fined Quorvand Holdings $5 million over costly audits."
    # The second text is corrupted on purpose.
    contents = [sentence, sentence + b"\xff", sentence]
    raw_df = frame(spark, "id int, raw binary", enumerate(contents, start=1))
    texts_df = raw_df.coalesce(1).select(
        "id", F.col("raw").cast("string").alias("content")
    )
    for model in (tagger.Tagger.load(model_path), ModelExtractor(capitalized_runs)):
        assert rows(model.mentions(texts_df)) == [
            (n, "Quorvand Holdings", "ORG") for n in (1, 3)
        ]
        assert rows(
            model.answers(texts_df).filter(F.col("failure").isNotNull()), "id"
        ) == [(2,)]


def test_tagging_error_fails_only_affected_row(spark, model_path, monkeypatch):
    original_names = chain_model.TokenBatch.names

    def raise_on_long_text(batch, weights):
        if batch.sizes.max() > 100:
            raise MemoryError("made up for the test")
        return original_names(batch, weights)

    monkeypatch.setattr(chain_model.TokenBatch, "names", raise_on_long_text)
    sentence = "Regulators fined Quorvand Capital $5 million over costly audits. "
    texts_df = frame(
        spark, TEXTS_SCHEMA, [(n, sentence * (50 if n == 3 else 1)) for n in range(6)]
    )
    tokens = (
        with_tokens(texts_df, F.col("content")).toArrow()["tokens"].combine_chunks()
    )
    results = chain_model.guarded_names(tokens, tagger.Tagger.load(model_path).weights)
    assert results.pop(3) == (None, "MemoryError: made up for the test")
    assert results == [([(17, 33, "ORG")], None)] * 5


def test_full_batch_tagging_stays_within_memory_limit(spark, model_path):
    sentence = "Regulators fined Quorvand Capital $5 million over costly audits. "
    tokens = tokenize_texts(spark, "", sentence, sentence + "and so on, " * 45, None)
    weights = tagger.Tagger.load(model_path).weights
    expected = chain_model.guarded_names(tokens, weights)
    batch = tokens.take(np.arange(10_000) % len(tokens))
    actual, peak_mb = measure_peak_memory_mb(chain_model.guarded_names, batch, weights)
    assert expected[1] == ([(17, 33, "ORG")], None) and actual == expected * 2500
    assert peak_mb < 25


def test_long_text_gradient_stays_within_memory_limit(spark):
    batch = chain_model.TokenBatch(
        tokenize_texts(spark, "shares of Nord Bank rose " * 4000)
    )
    weights = np.zeros(
        (chain_model.NUM_WEIGHT_ROWS, chain_model.NUM_LABELS), np.float32
    )
    gradient = np.zeros(weights.shape, np.int64)
    _, peak_mb = measure_peak_memory_mb(
        batch.add_gradient, gradient, batch.labels([[]]), weights
    )
    # No token is labelled as an entity, but the model gives each an entity probability above 0.5.
    outside_gradient = (
        gradient[:NUM_FEATURE_ROWS, 0].sum() / chain_model.ERROR_UNITS / len(FEATURES)
    )
    assert 10_000 < outside_gradient < 20_000
    assert peak_mb < 35
