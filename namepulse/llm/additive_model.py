"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair.
Cyclic gradient boosting adds one shallow tree, scaled by the learning rate, to each table in turn.
Features are binned, so each tree is fitted on a histogram and only updates the table's entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 12
_LEARNING_RATE = 0.2
# L2 regularization, added to each leaf's Hessian so that leaves with few rows get small updates.
_RIDGE = 3.0
# Stop boosting after this many consecutive rounds with no improvement in validation loss.
_EARLY_STOPPING_ROUNDS = 5
_MIN_GAIN = 1e-4


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between distinct values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    quantile_indices = np.minimum(
        np.searchsorted(distinct, quantiles), len(distinct) - 2
    )
    gap_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct))[-(num_bins // 8 + 1) :]
    )
    return (distinct[gap_indices].astype(float) + distinct[gap_indices + 1]) / 2


@dataclass
class Term:
    """A lookup ``table`` with one axis per feature in ``features`` and bin edges in ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


def _leaf_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _RIDGE)


def _fit_feature_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a tree of at most ``depth`` levels on one feature and return each bin's Newton step."""
    left_grad = np.cumsum(gradient)
    left_hess = np.cumsum(hessian)
    total_grad = left_grad[-1]
    total_hess = left_hess[-1]
    gains = _leaf_score(left_grad, left_hess) + _leaf_score(
        total_grad - left_grad, total_hess - left_hess
    )
    split_index = int(gains.argmax()) + 1
    if depth == 0 or split_index == len(gradient):
        return np.full(len(gradient), total_grad / (total_hess + _RIDGE))
    children = (slice(split_index), slice(split_index, None))
    return np.concatenate(
        [
            _fit_feature_tree(gradient[child], hessian[child], depth - 1)
            for child in children
        ]
    )


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of the best tree with one split on each of two features."""

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:, :]
        total = top_left[-1, -1]
        return np.array(
            [
                [top_left, top - top_left],
                [left - top_left, total - top - left + top_left],
            ]
        )

    grad_sums = sum_quadrants(gradient)
    hess_sums = sum_quadrants(hessian)
    gains = _leaf_score(grad_sums, hess_sums).sum(axis=(0, 1))
    row, col = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = grad_sums[:, :, row, col] / (hess_sums[:, :, row, col] + _RIDGE)
    is_bottom, is_right = (
        np.indices(gradient.shape) > np.array([row, col])[:, None, None]
    )
    return (
        float(gains[row, col]),
        leaf_values[is_bottom.astype(int), is_right.astype(int)],
    )


class _Booster:
    """Training rows and their current log-odds. Every sixth row is held out for early stopping."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, intercept: float) -> None:
        is_validation = np.arange(len(labels)) % 6 == 5
        order = np.argsort(is_validation, kind="stable")
        self.rows = rows[order]
        self.labels = labels[order]
        self.learning = int((~is_validation).sum())
        self.log_odds = np.full(len(labels), intercept)

    def histograms(self, term: Term, cell_indices: np.ndarray) -> list[np.ndarray]:
        train_slice = slice(self.learning)
        probs = _sigmoid(self.log_odds[train_slice])
        return [
            np.bincount(cell_indices[train_slice], weights, term.table.size).reshape(
                term.table.shape
            )
            for weights in (self.labels[train_slice] - probs, probs * (1 - probs))
        ]

    def _loss(self) -> float:
        eval_slice = slice(
            self.learning if self.learning < len(self.labels) else 0, None
        )
        return np.logaddexp(
            0, np.where(self.labels[eval_slice], -1, 1) * self.log_odds[eval_slice]
        ).mean()

    def boost(self, terms: list[Term], max_rounds: int) -> None:
        """Fit the terms' tables in place, then restore the round with the best validation loss."""
        cells_by_term = [term.cells(self.rows) for term in terms]
        best_state = (self._loss(), self.log_odds, [term.table for term in terms])
        stalled_rounds = 0
        for _ in range(max_rounds):
            for term, cell_indices in zip(terms, cells_by_term):
                histograms = self.histograms(term, cell_indices)
                tree = (
                    _fit_feature_tree(*histograms)
                    if term.table.ndim == 1
                    else _fit_interaction_tree(*histograms)[1]
                )
                term.table = term.table + _LEARNING_RATE * tree
                self.log_odds = (
                    self.log_odds + _LEARNING_RATE * tree.ravel()[cell_indices]
                )
            if (loss := self._loss()) < best_state[0] - _MIN_GAIN:
                best_state = (loss, self.log_odds, [term.table for term in terms])
                stalled_rounds = 0
            elif (stalled_rounds := stalled_rounds + 1) == _EARLY_STOPPING_ROUNDS:
                break
        _, self.log_odds, tables = best_state
        for term, table in zip(terms, tables):
            term.table = table


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, pairs: int = 6, max_rounds: int = 100
    ) -> AdditiveModel:
        """Fit the main effects, then the ``pairs`` interactions that best explain the residuals.

        The rows should be shuffled. With no rows or only one class, the model is intercept-only
        and predicts the smoothed positive rate.
        """
        num_positives = int(labels.sum())
        num_features = rows.shape[1]
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        if num_positives in (0, len(labels)):
            return cls(intercept, [])
        booster = _Booster(rows, labels, intercept)
        fine_edges, coarse_edges = (
            [_compute_bin_edges(x, num_bins) for x in rows.T]
            for num_bins in (_FEATURE_BINS, _PAIR_BINS)
        )
        main_effects = [
            Term.blank((feature,), fine_edges) for feature in range(num_features)
        ]
        booster.boost(main_effects, max_rounds)

        def score_interaction(term: Term) -> float:
            return _fit_interaction_tree(
                *booster.histograms(term, term.cells(booster.rows))
            )[0]

        candidates = [
            Term.blank(pair, coarse_edges)
            for pair in combinations(range(num_features), 2)
        ]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
        booster.boost(interactions, max_rounds)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)

    def to_dict(self) -> dict:
        terms = [
            [
                list(term.features),
                [edges.tolist() for edges in term.cuts],
                term.table.tolist(),
            ]
            for term in self.terms
        ]
        return {"intercept": self.intercept, "terms": terms}

    @classmethod
    def from_dict(cls, data: dict) -> AdditiveModel:
        terms = [
            Term(tuple(features), tuple(map(np.array, bin_edges)), np.array(table))
            for features, bin_edges, table in data["terms"]
        ]
        return cls(data["intercept"], terms)
