"""Trainable models for named entity recognition and entity type classification.

Both models use feature hashing, so their size is bounded regardless of the training data.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from namepulse.functions.payloads import decode_utf8
from namepulse.operators.chain_model import (
    NUM_LABELS,
    NUM_WEIGHT_ROWS,
    Span,
    guarded_names,
)
from namepulse.operators.chain_training import DEFAULT_EPOCHS, fit_weights
from namepulse.operators.recognizer import extract_mentions_with_metrics
from namepulse.operators.span_features import (
    NUM_HASH_BUCKETS,
    describe_marked_spans,
    with_features,
)
from namepulse.operators.token_features import FEATURES, with_tokens
from namepulse.settings import ENTITY_TYPES
from namepulse.sources.location import StoragePath
from namepulse.sources.workspace import Workspace, ship_package

log = logging.getLogger(__name__)

_SPANS_DDL = "array<struct<start_pos: int, end_pos: int, label: string>>"
_PREDICTION_DDL = f"struct<spans: {_SPANS_DDL}, failure: string>"
_WEIGHTS_SCHEMA = "label long, weights binary"
_MANIFEST_FILE = "_manifest.json"
# Defines how a saved weight matrix is interpreted; checked for compatibility on load.
_MODEL_SIGNATURE = {
    "shape": [NUM_WEIGHT_ROWS, NUM_LABELS],
    "types": list(ENTITY_TYPES),
    "features": list(FEATURES),
}


class InvalidModelError(ValueError):
    """A saved model is missing, corrupt or incompatible with this version of the tagger."""


class TypeClassifier:
    """Classifies a marked entity, even an unseen one, into four types by its text and context."""

    def __init__(self, model: PipelineModel) -> None:
        self._model = model

    def save(self, path: str) -> None:
        self._model.save(path)

    @classmethod
    def load(cls, path: str) -> TypeClassifier:
        return cls(PipelineModel.load(path))

    @classmethod
    def fit(
        cls, names: DataFrame, workspace: Workspace, min_count: int = 2
    ) -> TypeClassifier:
        """Train on rows of ``content``, ``start_pos``, ``end_pos`` and ``entity_type``."""
        train_df = _prepare_training_rows(
            describe_marked_spans(names), workspace, min_count
        )
        train_df = train_df.where(F.col("type_no").isNotNull())
        return cls(
            Pipeline(
                stages=[_build_vectorizer(min_count), _build_type_estimator()]
            ).fit(train_df)
        )

    def predict(self, spans: DataFrame) -> DataFrame:
        """Replace ``content`` with ``span_text``, its predicted type and its probability."""
        passthrough_cols = [name for name in spans.columns if name != "content"]
        scored = self._model.transform(with_features(describe_marked_spans(spans)))
        confidence = F.array_max(vector_to_array("type_chances")).alias("confidence")
        return scored.select(
            *passthrough_cols,
            "span_text",
            _decode_predicted_type().alias("predicted_type"),
            confidence,
        )


class Tagger:
    """Detects and classifies named entities in text. A drop-in replacement for any extractor."""

    def __init__(self, spark: SparkSession, weights: np.ndarray) -> None:
        """``weights`` is the model's fixed-size weight matrix."""
        ship_package(spark)
        self._spark, self.weights = spark, weights
        self._shared = spark.sparkContext.broadcast(weights)

    @classmethod
    def fit(
        cls, examples: DataFrame, workspace: Workspace, rounds: int = DEFAULT_EPOCHS
    ) -> Tagger:
        """Train on rows of ``content`` and ``spans``. Texts with invalid UTF-8 are skipped."""
        weights = fit_weights(examples, workspace, rounds)
        if not (weights[:, 1:] > 0).any():
            log.warning("the examples have no names, so this tagger will not find any")
        return cls(workspace.spark, weights)

    def save(self, path: str) -> None:
        """Write each label's weights as 32-bit floats, and then a manifest with a checksum."""
        columns = [column.astype("<f4").tobytes() for column in self.weights.T]
        table = pa.table({"label": range(NUM_LABELS), "weights": columns})
        self._spark.createDataFrame(table).write.parquet(path)
        manifest = {
            "layout": _MODEL_SIGNATURE,
            "sha256": hashlib.sha256(b"".join(columns)).hexdigest(),
        }
        (StoragePath(self._spark, path) / _MANIFEST_FILE).publish_json(manifest)

    @classmethod
    def load(cls, path: str) -> Tagger:
        """Load a tagger, raising ``InvalidModelError`` unless its signature and checksum match.

        A tagger with missing weights would fail silently, as if the feed had no entities.
        """
        spark = SparkSession.active()
        manifest_path = StoragePath(spark, path) / _MANIFEST_FILE
        if not manifest_path.exists():
            raise InvalidModelError(
                f"{path} holds no model, or saving it did not finish"
            )
        manifest = manifest_path.read_json()
        if manifest["layout"] != _MODEL_SIGNATURE:
            raise InvalidModelError(
                f"the model in {path} was trained on other features"
            )
        table = (
            spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(path)
            .limit(NUM_LABELS)
            .toArrow()
            .sort_by("label")
        )
        weight_bytes = b"".join(table["weights"].drop_null().to_pylist())
        if hashlib.sha256(weight_bytes).hexdigest() != manifest["sha256"]:
            raise InvalidModelError(
                f"the weights in {path} are incomplete or have been changed"
            )
        return cls(
            spark,
            np.frombuffer(weight_bytes, "<f4")
            .reshape(NUM_LABELS, NUM_WEIGHT_ROWS)
            .T.copy(),
        )

    def answers(self, texts: DataFrame) -> DataFrame:
        """Replace ``content`` with its predicted ``spans``, or an error message in ``failure``.

        Invalid UTF-8 and tagging errors affect only the row in which they occur.
        """
        broadcast_weights = self._shared
        arrow_type = _ddl_to_arrow_type(_PREDICTION_DDL)

        def tag(tokens: pa.Array) -> pa.Array:
            return pa.array(guarded_names(tokens, broadcast_weights.value), arrow_type)

        def with_span_text(span: Column) -> Column:
            length = span["end_pos"] - span["start_pos"]
            return span.withField(
                "span_text", F.substr("content", span["start_pos"] + 1, length)
            )

        # Mark the UDF nondeterministic, or Catalyst re-evaluates it for each filter on its result.
        prediction = F.arrow_udf(tag, _PREDICTION_DDL).asNondeterministic()("tokens")
        tagged = with_tokens(texts, decode_utf8("content")).withColumn(
            "_answer", prediction
        )
        encoding_error = F.when(
            ~F.is_valid_utf8("content"), "the text is not valid UTF-8"
        )
        return tagged.select(
            *(name for name in texts.columns if name != "content"),
            F.when(
                encoding_error.isNull(), F.transform("_answer.spans", with_span_text)
            ).alias("spans"),
            F.coalesce(encoding_error, "_answer.failure").alias("failure"),
        )

    def mentions(self, texts: DataFrame) -> DataFrame:
        """Extract each row's distinct entities, keeping its other columns. Does not shuffle."""
        return extract_mentions_with_metrics(self.answers(texts))

    def spans(self, texts: DataFrame, key: str) -> DataFrame:
        """Return one row per entity span, with its text's ``key`` and offsets in code points."""
        exploded = self.answers(texts.select(key, "content")).select(
            key, F.inline("spans")
        )
        entity_type = F.col("label").alias("entity_type")
        return exploded.select(key, "start_pos", "end_pos", "span_text", entity_type)


def _ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _build_vectorizer(min_count: int) -> CountVectorizer:
    """Build a vectorizer that drops only rare terms: its vocabulary fits every hash bucket."""
    return CountVectorizer(
        inputCol="terms",
        outputCol="features",
        minDF=min_count,
        vocabSize=NUM_HASH_BUCKETS + 1,
    )


def _build_type_estimator() -> NaiveBayes:
    return NaiveBayes(
        labelCol="type_no",
        predictionCol="predicted_no",
        probabilityCol="type_chances",
        rawPredictionCol="",
        smoothing=0.1,
    )


def _decode_predicted_type() -> Column:
    return F.get(F.lit(list(ENTITY_TYPES)), F.col("predicted_no").cast("int"))


def _prepare_training_rows(
    examples: DataFrame, workspace: Workspace, min_count: int
) -> DataFrame:
    """Materialize ``terms`` and the label ``type_no``, which is null for non-entity spans.

    MLlib indexes only the classes that it sees and needs at least one feature, so a few placeholder
    examples of every class are added. Their only term never occurs in a real span.
    """
    entity_types = F.lit(list(ENTITY_TYPES))
    label = (
        (F.array_position(entity_types, F.col("entity_type")) - 1)
        .cast("double")
        .alias("type_no")
    )
    classes = F.lit([*map(float, range(len(ENTITY_TYPES))), None])
    placeholders = workspace.spark.range(min_count, numPartitions=1).select(
        F.explode(classes), F.lit(["blank"])
    )
    return workspace.save(
        with_features(examples).select(label, "terms").union(placeholders)
    )


def _filter_entity_spans() -> Column:
    """Return the distinct, non-empty ``spans`` that have an entity label and lie in ``content``."""

    def is_valid(span: Column) -> Column:
        in_bounds = (span["start_pos"] >= 0) & (span["end_pos"] <= F.length("content"))
        return (
            span["label"].isin(*ENTITY_TYPES)
            & in_bounds
            & (span["start_pos"] < span["end_pos"])
        )

    return F.array_distinct(F.filter("spans", is_valid))


def labelled_names(annotated: DataFrame) -> DataFrame:
    """Return one row per labelled entity: ``text_id``, ``content``, offsets and ``entity_type``."""
    entities = annotated.select("text_id", "content", F.inline(_filter_entity_spans()))
    return entities.withColumnRenamed("label", "entity_type")


def build_examples_from_offsets(annotated: DataFrame) -> DataFrame:
    """Build training examples from texts with labelled spans.

    Each text is weighted by the logarithm of its duplicate count, so a very frequent text is
    learned well without dominating the training set.
    """
    labelled = annotated.where(F.col("spans").isNotNull())
    text_counts = labelled.groupBy(
        "content", F.sort_array(_filter_entity_spans()).alias("spans")
    ).count()
    repeats = F.explode(F.sequence(F.lit(0), F.floor(F.log2("count"))))
    return text_counts.select("content", "spans", repeats).select("content", "spans")


def build_examples_from_mentions(
    texts: DataFrame, mentions: DataFrame, key: str
) -> DataFrame:
    """Build training examples from mentions without offsets by labelling every occurrence.

    If ``mentions`` lists an entity more than once for a text, its most frequent type is used.
    """
    arrow_type = _ddl_to_arrow_type(_SPANS_DDL)

    def find_spans(contents: pa.Array, entity_lists: pa.Array) -> pa.Array:
        names = (
            [(*entity.values(),) for entity in entities or ()]
            for entities in entity_lists.to_pylist()
        )
        return pa.array(
            map(_find_entity_spans, contents.fill_null("").to_pylist(), names),
            arrow_type,
        )

    ship_package(texts.sparkSession)
    majority_types = mentions.groupBy(key, "entity").agg(
        F.mode("entity_type", True).alias("entity_type")
    )
    entity_list = F.sort_array(F.collect_list(F.struct("entity", "entity_type"))).alias(
        "_names"
    )
    labelled = texts.join(majority_types.groupBy(key).agg(entity_list), key, "left")
    spans = F.arrow_udf(find_spans, _SPANS_DDL)(decode_utf8("content"), "_names")
    return labelled.select("content", spans.alias("spans"))


def _find_entity_spans(content: str, names: Iterable[tuple[str, str]]) -> list[Span]:
    """Find whole-word matches of ``names`` in a text, ignoring case and whitespace differences."""
    spans = []
    for name, entity_type in names:
        pattern = r"\s+".join(map(regex.escape, name.split()))
        matches = regex.finditer(
            rf"(?i)(?<![\p{{L}}\p{{N}}]){pattern}(?![\p{{L}}\p{{N}}])", content
        )
        spans += [(*match.span(), entity_type) for match in matches]
    return spans


def with_quality_metrics(agreement: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to the result of ``extraction.compute_agreement``."""
    tp = F.col("agreed")
    fp = F.col("extra")
    fn = F.col("missed")
    return agreement.withColumns(
        {
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
