"""Jobs that train an entity recognizer, evaluate it on held-out texts and run inference.

Each job saves its model, reloads it for inference, and logs the held-out metrics per entity
type. The metrics are also written to ``quality.json`` next to the model.
"""

from __future__ import annotations

import logging
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.operators import tagger
from namepulse.operators.distillation import distill, tag_events
from namepulse.operators.extraction import (
    compute_agreement,
    compute_recognizer_agreement,
)
from namepulse.plans.counting import run_counting_job
from namepulse.sources.location import StoragePath
from namepulse.sources.tables import Table, load
from namepulse.sources.workspace import Workspace

__all__ = [
    "train_entity_tagger",
    "classify_entity_types",
    "distill_recognizer",
    "count_entities_pretrained_stream",
]

log = logging.getLogger(__name__)

Model = TypeVar("Model", tagger.Tagger, tagger.TypeClassifier)

_SPAN_KEY = ["text_id", "start_pos", "end_pos"]


def _split_annotated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split labelled texts into training and held-out sets, holding out every fifth text ID."""
    table = Table(spark, data_dir, "annotated_texts")
    labelled = table.read().filter(F.col("spans").isNotNull())
    is_held_out = F.col("text_id") % 5 == 0
    return labelled.filter(~is_held_out), table.spread(labelled.filter(is_held_out))


def _stored(model: Model, workspace: Workspace) -> Model:
    model.save(workspace.path("model"))
    return type(model).load(workspace.path("model"))


def _log_model_quality(agreement: DataFrame, workspace: Workspace) -> None:
    metrics = {
        row.entity_type: row.asDict()
        for row in tagger.with_quality_metrics(agreement).collect()
    }
    StoragePath(workspace.spark, workspace.path("quality.json")).publish_json(metrics)
    log.info("model in %s, held-out quality: %s", workspace.path("model"), metrics)


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on labelled texts and return its predicted spans for the held-out set."""
    workspace = Workspace(spark, "tagger")
    training, held_out = _split_annotated(spark, data_dir)
    model = _stored(
        tagger.Tagger.fit(tagger.build_examples_from_offsets(training), workspace),
        workspace,
    )
    predictions = model.spans(held_out.select("text_id", "content"), "text_id")
    predictions = workspace.save(
        predictions.select(*_SPAN_KEY, "entity_type"), "held-out"
    )
    _log_model_quality(
        compute_agreement(predictions, tagger.labelled_names(held_out), _SPAN_KEY),
        workspace,
    )
    return predictions


def classify_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a type classifier on annotated spans and return its held-out predictions.

    The reported recall for each type equals the accuracy on entities of that type.
    """
    workspace = Workspace(spark, "type-classifier")
    training, held_out = map(tagger.labelled_names, _split_annotated(spark, data_dir))
    model = _stored(tagger.TypeClassifier.fit(training, workspace), workspace)
    predictions = model.predict(held_out.drop("entity_type")).distinct()
    predictions = workspace.save(predictions, "held-out")
    predicted_spans = predictions.withColumnRenamed("predicted_type", "entity_type")
    _log_model_quality(
        compute_agreement(predicted_spans, held_out, _SPAN_KEY), workspace
    )
    return predictions


def distill_recognizer(
    spark: SparkSession, data_dir: str, held_out_source: str = "tidingsapi"
) -> DataFrame:
    """Train a tagger on external recognizer outputs and predict entities for a held-out source."""
    workspace = Workspace(spark, "distilled-tagger")
    articles = load(spark, data_dir, "articles")
    outputs = load(spark, data_dir, "model_outputs")
    is_held_out = F.col("source") == held_out_source
    training = articles.filter(~is_held_out)
    held_out = articles.filter(is_held_out)
    model = _stored(distill(training, outputs, workspace), workspace)
    predictions = tag_events(model, held_out, workspace)
    _log_model_quality(
        compute_recognizer_agreement(predictions, held_out, outputs), workspace
    )
    return predictions


def count_entities_pretrained_stream(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the main counting job with a saved, pretrained statistical recognizer.

    If ``model_path`` is omitted, a model is first trained on all of ``annotated_texts``.
    """
    if model_path is None:
        workspace = Workspace(spark, "pretrained-tagger")
        examples = tagger.build_examples_from_offsets(
            load(spark, data_dir, "annotated_texts")
        )
        model_path = workspace.path("model")
        tagger.Tagger.fit(examples, workspace).save(model_path)
    return run_counting_job(spark, data_dir, tagger.Tagger.load(model_path))
