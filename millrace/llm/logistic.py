"""Sparse logistic regression for a sample that fits in the memory of a single process."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from millrace.llm.batches import sizes_to_offsets

FEATURE_BITS = 22
_SWEEPS = 40
_FULL_SWEEP_EVERY = 8
# Chi-squared thresholds: many features reach the first by chance, but none reach the second by chance.
_DOUBTFUL, _CONVINCING = 25.0, 50.0
_L1_RATIO = 0.2
_MIN_CURVATURE = 1e-5
_STEP_SIZES = tuple(0.5**halvings for halvings in range(12))

# A sparse column: its non-zero row indices, their values, and the regularisation penalty on its weight.
_Column = tuple[np.ndarray, np.ndarray | float, float]


@dataclass(frozen=True)
class Examples:
    """Rows of hashed feature sets, stored in one flat array, each with a few numeric ``inputs`` in [0, 1]."""

    features: np.ndarray
    sizes: np.ndarray
    inputs: np.ndarray

    def where(self, mask: np.ndarray) -> Examples:
        """Return the rows selected by a boolean mask."""
        return Examples(
            self.features[np.repeat(mask, self.sizes)],
            self.sizes[mask],
            self.inputs[mask],
        )

    def with_input(self, values: np.ndarray) -> Examples:
        """Return these rows with ``values`` appended as a numeric input column."""
        return Examples(
            self.features, self.sizes, np.column_stack([self.inputs, values])
        )

    def occurrences(self, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and index into ``selected``, which must be sorted, of each matching feature."""
        is_selected = np.zeros(1 << FEATURE_BITS, bool)
        is_selected[selected] = True
        matches = np.flatnonzero(is_selected[self.features])
        return np.searchsorted(
            sizes_to_offsets(self.sizes), matches, "right"
        ) - 1, np.searchsorted(selected, self.features[matches])


@dataclass(frozen=True)
class LinearModel:
    """Weights for the selected features and all numeric inputs, plus a bias."""

    features: np.ndarray
    weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probabilities(self, examples: Examples) -> np.ndarray:
        """Return the positive-class probability for each row."""
        rows, feature_indices = examples.occurrences(self.features)
        feature_scores = np.bincount(
            rows, self.weights[feature_indices], len(examples.sizes)
        )
        return _sigmoid(
            feature_scores + examples.inputs @ self.input_weights + self.bias
        )


def fit_logistic(
    examples: Examples, labels: np.ndarray, penalty: float, max_features: int
) -> LinearModel:
    """Fit an adaptive elastic net on the features that a chi-squared test ranks highest.

    The ``penalty`` decreases as a feature's statistic increases. Predictive words therefore keep their weight even
    when correlated with others, while noise words, whose weights would accumulate in a long text, are shrunk.
    If all labels are equal, the model always predicts that label. With no labels it predicts 0.
    """
    input_count = examples.inputs.shape[1]
    if labels.all() or not labels.any():
        return LinearModel(
            np.empty(0, int),
            np.empty(0),
            np.zeros(input_count),
            np.inf if labels.any() else -np.inf,
        )
    features, chi2 = _select_top_features(examples, labels, max_features)
    rows, feature_indices = examples.occurrences(features)
    sort_order = np.argsort(
        feature_indices.astype(np.min_scalar_type(len(features))), kind="stable"
    )
    rows_by_feature = np.split(
        rows[sort_order], sizes_to_offsets(np.bincount(feature_indices))[1:]
    )[:-1]
    all_rows = np.arange(len(labels))
    columns = [(all_rows, 1.0, 0.0)]
    columns += [(all_rows, values, penalty) for values in examples.inputs.T]
    penalties = penalty * (_CONVINCING / np.maximum(chi2, _DOUBTFUL)) ** 2
    columns += [
        (indices, 1.0, strength)
        for indices, strength in zip(rows_by_feature, penalties, strict=True)
    ]
    weights = _coordinate_descent(columns, labels)
    nonzero = np.flatnonzero(weights[1 + input_count :])
    return LinearModel(
        features[nonzero],
        weights[1 + input_count + nonzero],
        weights[1 : 1 + input_count],
        weights[0],
    )


def _select_top_features(
    examples: Examples, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(examples.features)
    positive_counts = np.bincount(
        examples.where(labels).features, minlength=len(counts)
    )
    features = np.flatnonzero((counts > 0) & (counts < len(labels)))
    counts = counts[features]
    positive_counts = positive_counts[features]
    chi2 = (positive_counts - counts * labels.mean()) ** 2 / (
        counts * (1 - counts / len(labels)) * labels.var()
    )
    top_indices = np.sort(np.argsort(-chi2, kind="stable")[:max_features])
    return features[top_indices], chi2[top_indices]


def _coordinate_descent(columns: list[_Column], labels: np.ndarray) -> np.ndarray:
    """Fit weights by coordinate-wise Newton steps with a backtracking line search (Yuan, Ho and Lin, 2012)."""
    penalties = np.array([penalty for _, _, penalty in columns])

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        log_loss = np.logaddexp(0, np.where(labels, -margins, margins)).sum()
        return log_loss + penalties @ (weights**2 / 2 + _L1_RATIO * np.abs(weights))

    weights, margins = np.zeros(len(columns)), np.zeros(len(labels))
    weights[0] = margins[:] = np.log(labels.mean() / (1 - labels.mean()))
    for sweep in range(_SWEEPS):
        active_set = (
            np.flatnonzero(weights)
            if sweep % _FULL_SWEEP_EVERY
            else range(len(columns))
        )
        steps, shifts = _newton_step(
            columns, active_set, weights, _sigmoid(margins), labels
        )
        old_loss = loss(weights, margins)
        accepted = (
            size
            for size in _STEP_SIZES
            if loss(weights + size * steps, margins + size * shifts) < old_loss
        )
        step_size = next(accepted, 0.0)
        weights, margins = weights + step_size * steps, margins + step_size * shifts
    return weights


def _newton_step(
    columns: list[_Column],
    active_set: Iterable[int],
    weights: np.ndarray,
    probs: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one coordinate descent sweep over a quadratic approximation of the loss.

    Returns the weight updates, clipped to [-1, 1], and the change in each row's margin.
    """
    curvatures = np.maximum(probs * (1 - probs), _MIN_CURVATURE)
    gradients = probs - labels
    steps = np.zeros(len(columns))
    for i in active_set:
        rows, values, penalty = columns[i]
        weight = float(weights[i])
        row_gradients = gradients[rows]
        l1_penalty = penalty * _L1_RATIO
        gradient = float((row_gradients * values).sum()) + penalty * weight
        if weight == 0 and abs(gradient) <= l1_penalty:
            continue
        weighted_values = curvatures[rows] * values
        curvature = float((weighted_values * values).sum()) + penalty + 1e-9
        target = weight - gradient / curvature
        soft_thresholded = math.copysign(
            max(abs(target) - l1_penalty / curvature, 0), target
        )
        steps[i] = step = min(max(soft_thresholded - weight, -1), 1)
        gradients[rows] = row_gradients + step * weighted_values
    return steps, (gradients - (probs - labels)) / curvatures


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
