"""Score text quality with an additive model trained on labelled documents.

All features are derived from the text alone. Neither fitting nor scoring shuffles the text column.
The model has a few thousand parameters and is interpretable: each table gives a feature's
contribution to the log-odds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.llm import ragged
from namepulse.llm.additive_model import AdditiveModel
from namepulse.llm.frames import bytes_or_empty, quoted_col, with_arrow_columns
from namepulse.llm.text_features import FEATURE_NAMES, features
from namepulse.sources.location import StoragePath

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3

_BATCH_BYTES = 2**19


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    return [
        ragged.list_rows(
            features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        )
    ]


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> QualityClassifier:
        """Train on at most ``max_rows`` labelled documents, sampled by ID hash.

        The limit bounds both the label broadcast and the rows collected to the driver. Null labels
        and IDs are ignored, IDs are deduplicated, and an ID with conflicting labels counts as good.
        Without labels, every text scores 0.5.
        """
        valid_labels = labels.filter(
            quoted_col(doc_id).isNotNull() & quoted_col(label).isNotNull()
        )
        sample = (
            valid_labels.groupBy(quoted_col(doc_id).alias("id"))
            .agg(F.max(quoted_col(label) == 1).alias("good"))
            .orderBy(F.xxhash64("id"), "id")
            .limit(max_rows)
        )
        texts = docs.select(
            quoted_col(doc_id).alias("id"), quoted_col(text).alias("text")
        )
        features_df = with_arrow_columns(
            texts.join(F.broadcast(sample), "id"),
            [bytes_or_empty("text")],
            "features array<float>",
            _extract_feature_lists,
            keep=["id", "good"],
            batch_bytes=_BATCH_BYTES,
        )
        examples = features_df.groupBy("id", "good").agg(
            F.min("features").alias("features")
        )
        table = (
            examples.withColumn("order", F.xxhash64("id")).toArrow().sort_by("order")
        )
        feature_matrix = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURE_NAMES))
        )
        return cls(AdditiveModel.fit(feature_matrix, table["good"].to_numpy()))

    def score(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        text: str = "text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``score`` (probability of being good) and ``predicted`` (1 if >= ``threshold``).

        A null text is scored as empty, identical texts get the same score, and empty input gives
        empty output. Very long texts are processed in chunks, which does not affect the result.
        The ``keep`` columns (default: all) are passed through, unless an added column replaces them.
        """
        model = self.model

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            scores = model.probabilities(features(texts))
            return [scores, (scores >= threshold).astype(np.int32)]

        output_schema = "score double, predicted int"
        return with_arrow_columns(
            docs, [bytes_or_empty(text)], output_schema, score_batch, keep, _BATCH_BYTES
        )

    def save(self, spark: SparkSession, path: str) -> None:
        StoragePath(spark, path).publish_json(
            {"features": FEATURE_NAMES, "model": self.model.to_dict()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        saved = StoragePath(spark, path).read_json()
        if tuple(saved["features"]) != FEATURE_NAMES:
            raise ValueError(f"the model at {path} was fitted on other features")
        return cls(AdditiveModel.from_dict(saved["model"]))
