"""Forward-backward and Viterbi algorithms for a linear-chain conditional random field (CRF).

The CRF assigns each token a BIO tag (begin, inside, outside), so a name may have any length and any
case. Each token depends on the previous one, which column expressions cannot express. Both
algorithms therefore run on Arrow batches of ``token_features``, vectorized across all texts one
token position at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from namepulse.operators.token_features import NUM_FEATURE_ROWS, FEATURES
from namepulse.settings import ENTITY_TYPES

Span = tuple[int, int, str]

# Label 0 is O (outside), followed by the B (begin) and I (inside) labels of each entity type.
NUM_LABELS = 1 + 2 * len(ENTITY_TYPES)
# The weight matrix holds the feature rows, followed by the label transition rows.
NUM_WEIGHT_ROWS = NUM_FEATURE_ROWS + NUM_LABELS
# Errors are quantized to multiples of 1 / ERROR_UNITS, so that their sums are exact in any order.
# This also rounds the errors of correctly predicted tokens to zero, keeping the gradient sparse.
ERROR_UNITS = 64
# Memory use grows with the token count, so batches are processed in chunks of about this size.
CHUNK_TOKENS = 2**15

_IS_INSIDE_LABEL = (np.arange(NUM_LABELS) > 0) & (np.arange(NUM_LABELS) % 2 == 0)
_ALLOWED_TRANSITIONS = ~_IS_INSIDE_LABEL | np.isin(
    np.arange(NUM_LABELS) - np.arange(NUM_LABELS)[:, None], (0, 1)
)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def split_into_chunks(tokens: pa.StructArray) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each with about ``CHUNK_TOKENS`` tokens."""
    sizes = tokens.field("lengths").value_lengths().fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_TOKENS
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(tokens)]
    return map(slice, boundaries, boundaries[1:])


class TokenBatch:
    """The tokens of a batch of texts, concatenated into flat arrays."""

    def __init__(self, tokens: pa.StructArray) -> None:
        advances, lengths, features = tokens.flatten()
        self.sizes = lengths.value_lengths().to_numpy()
        self.offsets = np.append(0, np.cumsum(self.sizes))
        self.features = features.flatten().to_numpy().reshape(-1, len(FEATURES))
        char_offsets = np.append(0, np.cumsum(advances.flatten().to_numpy()))
        self.ends = char_offsets[1:] - np.repeat(
            char_offsets[self.offsets[:-1]], self.sizes
        )
        self.starts = self.ends - lengths.flatten().to_numpy()

    def _steps(self) -> list[np.ndarray]:
        """Return token indices per time step: every text's second token, then third, and so on."""
        by_size = np.argsort(-self.sizes)
        starts = self.offsets[by_size]
        sizes = self.sizes[by_size]
        counts = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0)))
        return [starts[:count] + step for step, count in enumerate(counts, start=1)]

    def _scores(self, weights: np.ndarray) -> np.ndarray:
        scores = sum(weights.take(rows, axis=0) for rows in self.features.T).astype(
            float
        )
        scores[np.ix_(self.offsets[:-1][self.sizes > 0], _IS_INSIDE_LABEL)] = -np.inf
        return scores

    def labels(self, spans: Iterable[Sequence[Span]]) -> np.ndarray:
        """Convert spans to per-token labels. On overlap, prefer the earliest, then the longest."""
        labels = np.zeros(len(self.ends), int)
        for first, stop, text_spans in zip(self.offsets, self.offsets[1:], spans):
            text_labels, starts, ends = (
                array[first:stop] for array in (labels, self.starts, self.ends)
            )
            for start, end, entity_type in sorted(
                text_spans, key=lambda span: (span[0], -span[1], span[2])
            ):
                span_labels = text_labels[
                    ends.searchsorted(start, "right") : starts.searchsorted(end)
                ]
                if not span_labels.any():
                    span_labels[:] = 2 + 2 * ENTITY_TYPES.index(entity_type)
                    span_labels[:1] -= 1
        return labels

    def add_gradient(
        self, gradient: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> None:
        """Add the log-likelihood gradient (observed minus expected counts) to ``gradient``."""
        scores = self._scores(weights)
        steps = self._steps()
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = (
            np.exp(weights[NUM_FEATURE_ROWS:].astype(float)) * _ALLOWED_TRANSITIONS
        )
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for step in steps:
            forward[step] = _normalize_rows(
                forward[step - 1] @ transitions * emissions[step]
            )
        for step in reversed(steps):
            backward[step - 1] = _normalize_rows(
                emissions[step] * backward[step] @ transitions.T
            )
        errors = np.eye(NUM_LABELS)[labels] - _normalize_rows(forward * backward)
        errors = np.rint(ERROR_UNITS * errors).astype(np.int64)
        token_indices, label_indices = np.nonzero(errors)
        nonzero_errors = errors[token_indices, label_indices]
        for rows in self.features.T:
            np.add.at(
                gradient.ravel(),
                (rows * NUM_LABELS)[token_indices] + label_indices,
                nonzero_errors,
            )

        transition_ends = np.concatenate([labels[:0], *steps])
        has_error = errors.any(axis=1)
        transition_ends = transition_ends[
            has_error[transition_ends] | has_error[transition_ends - 1]
        ]
        for chunk in np.array_split(
            transition_ends, 1 + len(transition_ends) * NUM_LABELS // CHUNK_TOKENS
        ):
            pair_scores = (
                forward[chunk - 1, :, None]
                * transitions
                * (emissions[chunk] * backward[chunk])[:, None]
            )
            expected = np.rint(
                ERROR_UNITS * pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)
            )
            gradient[NUM_FEATURE_ROWS:] -= expected.sum(axis=0).astype(np.int64)
        np.add.at(
            gradient[NUM_FEATURE_ROWS:],
            (labels[transition_ends - 1], labels[transition_ends]),
            ERROR_UNITS,
        )

    def names(self, weights: np.ndarray) -> list[list[Span]]:
        """Return each text's entity spans using Viterbi decoding. The spans never overlap."""
        path_scores = self._scores(weights)
        steps = self._steps()
        transitions = np.where(
            _ALLOWED_TRANSITIONS, weights[NUM_FEATURE_ROWS:], -np.inf
        )
        backpointers = np.zeros(path_scores.shape, np.int8)
        for step in steps:
            candidate_scores = path_scores[step - 1, :, None] + transitions
            backpointers[step] = candidate_scores.argmax(axis=1)
            path_scores[step] += candidate_scores.max(axis=1)
        labels = path_scores.argmax(axis=1)
        for step in reversed(steps):
            labels[step - 1] = backpointers[step, labels[step]]
        first_tokens = np.flatnonzero(labels % 2)
        last_tokens = np.flatnonzero(
            (labels > 0) & ~np.append(_IS_INSIDE_LABEL[labels[1:]], False)
        )
        entity_types = [ENTITY_TYPES[label // 2] for label in labels[first_tokens]]
        spans = list(
            zip(
                self.starts[first_tokens].tolist(),
                self.ends[last_tokens].tolist(),
                entity_types,
            )
        )
        boundaries = np.searchsorted(first_tokens, self.offsets)
        return [spans[start:stop] for start, stop in zip(boundaries, boundaries[1:])]


def guarded_names(tokens: pa.StructArray, weights: np.ndarray) -> list[tuple]:
    """Predict in chunks, returning ``(spans, failure)`` for each text."""
    return [
        result
        for chunk in split_into_chunks(tokens)
        for result in _predict_chunk(tokens[chunk], weights)
    ]


def _predict_chunk(tokens: pa.StructArray, weights: np.ndarray) -> list[tuple]:
    """Predict spans for a chunk, bisecting it on error to isolate the failing texts."""
    try:
        return [(spans, None) for spans in TokenBatch(tokens).names(weights)]
    except Exception as error:
        if len(tokens) <= 1:
            return [(None, f"{type(error).__name__}: {error}")] * len(tokens)
    middle = len(tokens) // 2
    return _predict_chunk(tokens[:middle], weights) + _predict_chunk(
        tokens[middle:], weights
    )
