"""Entity extraction with a user-supplied NER model, and post-processing of its predictions.

A *recognizer* is a function from a text to ``(span_text, label)`` pairs. Jobs take a *loader*, a
zero-argument function that returns one, because models are slow to load and often cannot be
pickled. A recognizer that supports batch inference may also define a ``many`` method, which maps
a list of texts to their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.functions.text import has_text, normalize_name
from namepulse.schemas import RECOGNIZER_SPANS_SCHEMA
from namepulse.settings import ENTITY_TYPES
from namepulse.sources.workspace import ship_package

Recognizer = Callable[[str], Iterable[tuple[str, str]]]
ModelLoader = Callable[[], Recognizer]

_SPAN_TYPE = pa.struct([("span_text", pa.string()), ("label", pa.string())])
_PREDICTION_TYPE = pa.struct(
    [("spans", pa.list_(_SPAN_TYPE)), ("failure", pa.string())]
)


class ModelExtractor:
    """Applies a recognizer to batch and streaming DataFrames, loading it once per Python worker.

    Invalid UTF-8 or a model error yields no entities for that text and does not fail the job. A
    model load error does fail the job, since it would otherwise look like a feed with no entities.
    """

    def __init__(
        self, load_model: ModelLoader, types: tuple[str, ...] = ENTITY_TYPES
    ) -> None:
        self._pickled_loader = cloudpickle.dumps(load_model)
        self._types = types

    def answers(self, texts: DataFrame) -> DataFrame:
        """Replace ``content`` with the model's raw ``spans``, or with its error in ``failure``."""
        ship_package(texts.sparkSession)
        pickled_loader = self._pickled_loader

        def recognize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _load_model(pickled_loader)
            for batch in batches:
                yield pa.array(
                    _predict_batch(model, batch.to_pylist()), _PREDICTION_TYPE
                )

        # Mark the UDF nondeterministic, or Catalyst re-evaluates it for each filter on its output.
        recognize_udf = F.arrow_udf(
            recognize, f"spans {RECOGNIZER_SPANS_SCHEMA}, failure string"
        )
        content = F.col("content").cast("binary")
        predictions = texts.withColumn(
            "_answer", recognize_udf.asNondeterministic()(content)
        )
        return predictions.select(
            *(name for name in texts.columns if name != "content"), "_answer.*"
        )

    def mentions(self, texts: DataFrame) -> DataFrame:
        """Return each text's distinct ``entity`` and ``entity_type`` with its other columns."""
        return extract_mentions_with_metrics(self.answers(texts), self._types)


@lru_cache(maxsize=2)
def _load_model(pickled_loader: bytes) -> Recognizer:
    return cloudpickle.loads(pickled_loader)()


def _predict_batch(model: Recognizer, contents: list[bytes | None]) -> list[tuple]:
    """Return ``(spans, failure)`` per text, deduplicating re-polled texts before inference."""
    predictions, texts = {}, {}
    for content in filter(None, dict.fromkeys(contents)):
        try:
            if not (text := content.decode()).isspace():
                texts[content] = text
        except UnicodeDecodeError as error:
            predictions[content] = _make_failure_result(error)
    if hasattr(model, "many"):
        # If batch inference fails, retry the remaining texts individually to isolate the error.
        with suppress(Exception):
            for content, spans in zip(texts, model.many(list(texts.values()))):
                predictions[content] = _make_success_result(spans)
    for content, text in texts.items():
        if content not in predictions:
            try:
                predictions[content] = _make_success_result(model(text))
            except Exception as error:
                predictions[content] = _make_failure_result(error)
    return [predictions.get(content, ([], None)) for content in contents]


def _make_failure_result(error: Exception) -> tuple[None, str]:
    return None, _to_utf8_text(f"{type(error).__name__}: {error}")


def _make_success_result(spans: Iterable[tuple[str, str]]) -> tuple[list, None]:
    return [(_to_utf8_text(span), _to_utf8_text(label)) for span, label in spans], None


def _to_utf8_text(value: object) -> str | None:
    return None if value is None else str(value).encode(errors="replace").decode()


def is_entity_span(span: Column, types: tuple[str, ...] = ENTITY_TYPES) -> Column:
    """Check whether a raw span has a label in ``types`` and non-blank text."""
    return span["label"].isin(*types) & has_text(span["span_text"])


def extract_numbered_mentions(
    predictions: DataFrame, types: tuple[str, ...] = ENTITY_TYPES
) -> DataFrame:
    """Return each prediction's distinct entities, with ``mention_no`` in order of appearance."""
    entities = F.transform(
        F.filter("spans", lambda span: is_entity_span(span, types)),
        lambda span: F.struct(
            normalize_name(span["span_text"]).alias("entity"),
            span["label"].alias("entity_type"),
        ),
    )
    passthrough_cols = [
        name for name in predictions.columns if name not in ("spans", "failure")
    ]
    return (
        predictions.filter(F.col("failure").isNull())
        .select(
            *passthrough_cols,
            F.posexplode(F.array_distinct(entities)).alias("_position", "_name"),
        )
        .select(
            *passthrough_cols, (F.col("_position") + 1).alias("mention_no"), "_name.*"
        )
    )


def extract_mentions_with_metrics(
    predictions: DataFrame, types: tuple[str, ...] = ENTITY_TYPES
) -> DataFrame:
    """Return each prediction's distinct entities. Streams report ``failed_texts`` per batch."""
    if predictions.isStreaming:
        predictions = predictions.observe(
            "recognizer", F.count("failure").alias("failed_texts")
        )
    return extract_numbered_mentions(predictions, types).drop("mention_no")


def get_recognized_event_ids(predictions: DataFrame) -> DataFrame:
    """Return the distinct ``event_id`` values for which the recognizer succeeded at least once."""
    return predictions.filter(F.col("failure").isNull()).select("event_id").distinct()


def name_spans(
    predictions: DataFrame, types: tuple[str, ...] = ENTITY_TYPES
) -> DataFrame:
    """Return the entity spans of successful predictions: ``event_id``, ``span_text``, ``label``."""
    spans = predictions.filter(F.col("failure").isNull()).select(
        "event_id", F.explode("spans").alias("span")
    )
    return spans.filter(is_entity_span(F.col("span"), types)).select(
        "event_id", "span.*"
    )


def extract_span_mentions(
    predictions: DataFrame, types: tuple[str, ...] = ENTITY_TYPES
) -> DataFrame:
    """Return ``name_spans`` as ``event_id``, ``entity`` and ``entity_type``, keeping duplicates."""
    return name_spans(predictions, types).select(
        "event_id",
        normalize_name("span_text").alias("entity"),
        F.col("label").alias("entity_type"),
    )


def extract_event_mentions(
    predictions: DataFrame, types: tuple[str, ...] = ENTITY_TYPES
) -> DataFrame:
    """Return each event's distinct entities across all its predictions."""
    return extract_span_mentions(predictions, types).distinct()
