"""Distributed training of the conditional random field (CRF) in ``chain_model``.

Each epoch broadcasts the weights, computes a gradient per partition, sums those in Spark, and takes
one optimizer step on the driver. The weight matrix has a fixed size, so neither the broadcast nor
the collected result grows with the training data. Gradients are integers, so the model does not
depend on how the texts are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.functions.payloads import decode_utf8
from namepulse.operators.chain_model import (
    ERROR_UNITS,
    NUM_LABELS,
    NUM_WEIGHT_ROWS,
    TokenBatch,
    split_into_chunks,
)
from namepulse.operators.skew import repartition_across_tasks
from namepulse.operators.token_features import with_tokens
from namepulse.sources.workspace import Workspace, ship_package

DEFAULT_EPOCHS = 8

# RMSProp with Nesterov momentum. The damping term limits the step size for rare features.
_FIRST_RATE, _LAST_RATE = 0.12, 0.06
_MOMENTUM, _MEMORY, _DAMPING = 0.6, 0.7, 16

# Each feature's gradient is shuffled as one row, with a column per label.
_LABEL_COLUMNS = [f"label_{label}" for label in range(NUM_LABELS)]


def fit_weights(
    examples: DataFrame, workspace: Workspace, rounds: int = DEFAULT_EPOCHS
) -> np.ndarray:
    """Maximize the likelihood of ``spans`` given ``content``, training for ``rounds`` epochs."""
    ship_package(workspace.spark)
    texts = repartition_across_tasks(examples.select("content", "spans"), "content")
    tokenized = workspace.save(
        with_tokens(texts, decode_utf8("content")).select("tokens", "spans")
    )
    weights, velocity, mean_square = np.zeros(
        (3, NUM_WEIGHT_ROWS, NUM_LABELS), np.float32
    )
    for epoch, learning_rate in enumerate(
        np.linspace(_FIRST_RATE, _LAST_RATE, rounds).tolist(), start=1
    ):
        gradient = compute_gradient(tokenized, weights + _MOMENTUM * velocity)
        mean_square = _MEMORY * mean_square + (1 - _MEMORY) * gradient**2
        step = gradient / np.sqrt(mean_square / (1 - _MEMORY**epoch) + _DAMPING)
        velocity = _MOMENTUM * velocity + learning_rate * step
        weights += velocity
    workspace.discard(tokenized)
    return weights


def compute_gradient(tokenized: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood gradient over all rows of ``tokens`` and ``spans``."""
    broadcast_weights = tokenized.sparkSession.sparkContext.broadcast(weights)

    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros((NUM_WEIGHT_ROWS, NUM_LABELS), np.int64)
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in split_into_chunks(batch["tokens"])
        ):
            token_batch = TokenBatch(chunk["tokens"])
            spans = (
                [(*span.values(),) for span in text_spans]
                for text_spans in chunk["spans"].to_pylist()
            )
            token_batch.add_gradient(
                gradient, token_batch.labels(spans), broadcast_weights.value
            )
        row_indices = np.flatnonzero(gradient.any(axis=1))
        yield pa.record_batch(
            [row_indices, *gradient[row_indices].T], names=["row", *_LABEL_COLUMNS]
        )

    partial_gradients = tokenized.mapInArrow(
        compute_partition_gradient,
        ", ".join(f"{name} long" for name in ["row", *_LABEL_COLUMNS]),
    )
    totals = partial_gradients.groupBy("row").sum(*_LABEL_COLUMNS).toArrow()
    broadcast_weights.destroy()
    row_indices, *label_sums = (column.to_numpy() for column in totals.columns)
    gradient = np.zeros((NUM_WEIGHT_ROWS, NUM_LABELS), np.float32)
    gradient[row_indices] = np.column_stack(label_sums) / ERROR_UNITS
    return gradient
