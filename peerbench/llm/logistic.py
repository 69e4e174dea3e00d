"""Logistic regression on sparse text features and a few numeric inputs, for an in-memory sample.

`texts` is always an Arrow array with one list of (`feature`, `value`) structs per text.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep only features that are significantly associated with the label (p < 1e-5) and meet a minimum
# document frequency. Otherwise the many weak weights in a long text outweigh the strong ones.
_MIN_CHI_SQUARE = 19.5
_MIN_DOCUMENT_FREQUENCY = 3
_L2_PENALTY = 0.25
_ENTRIES_PER_BATCH = 500_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: weights for the selected `features` and the numeric inputs, plus a bias."""

    features: np.ndarray
    weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.ListArray, inputs: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each text and its row of `inputs`."""
        rows, columns, values = _build_sparse_entries(texts, self.features)
        text_logits = np.bincount(rows, values * self.weights[columns], len(texts))
        return _sigmoid(text_logits + inputs @ self.input_weights + self.bias)


def fit_linear_model(
    texts: pa.ListArray, inputs: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Fit a model to Boolean `labels`. With one class or no rows, it predicts roughly the prior.

    Each feature is scaled by its log-count ratio, so discriminative features are penalised less
    (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    features, scales = _select_features(texts, labels)
    rows, columns, values = _build_sparse_entries(texts, features)
    values = values * scales[columns]
    dense_inputs = np.column_stack([inputs, np.ones(len(labels))])
    prior_log_odds = np.log((labels.sum() + 0.01) / ((~labels).sum() + 1))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        feature_weights, dense_weights = np.split(weights, [len(features)])
        text_logits = np.bincount(rows, values * feature_weights[columns], len(labels))
        logits = text_logits + dense_inputs @ dense_weights + prior_log_odds
        errors = _sigmoid(logits) - labels
        gradients = [
            np.bincount(columns, values * errors[rows], len(features)),
            errors @ dense_inputs,
        ]
        loss = (np.logaddexp(0, logits) - logits * labels).sum()
        return (
            loss + _L2_PENALTY * (weights @ weights) / 2,
            np.hstack(gradients) + _L2_PENALTY * weights,
        )

    weights = _minimize_lbfgs(
        compute_loss_and_gradient, np.zeros(len(features) + dense_inputs.shape[1])
    )
    feature_weights, input_weights, (bias,) = np.split(weights, [len(features), -1])
    return LinearModel(
        features, feature_weights * scales, input_weights, bias + prior_log_odds
    )


def _select_features(
    texts: pa.ListArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features with a chi-square test and return them with their log-count ratios."""
    features, values = texts.flatten().flatten()
    encoded = features.dictionary_encode()
    values = values.to_numpy()
    feature_indices = encoded.indices.to_numpy()
    is_positive = np.repeat(labels, pc.list_value_length(texts).to_numpy())
    doc_frequencies, sums, sums_of_squares, positive_sums = totals = np.zeros(
        (4, len(encoded.dictionary))
    )
    for start in range(0, len(feature_indices), _ENTRIES_PER_BATCH):
        batch = slice(start, start + _ENTRIES_PER_BATCH)
        batch_weights = (
            None,
            values[batch],
            values[batch] ** 2,
            values[batch] * is_positive[batch],
        )
        for acc, weights in zip(totals, batch_weights):
            acc += np.bincount(feature_indices[batch], weights, len(acc))
    n_samples = max(len(labels), 1)
    n_positive = labels.sum()
    positive_rate = n_positive / n_samples
    variance = (
        (sums_of_squares - sums**2 / n_samples) * positive_rate * (1 - positive_rate)
    )
    chi_square = (positive_sums - sums * positive_rate) ** 2 / np.maximum(
        variance, 1e-6
    )
    is_selected = (chi_square >= _MIN_CHI_SQUARE) & (
        doc_frequencies >= _MIN_DOCUMENT_FREQUENCY
    )

    positive_means = positive_sums[is_selected] / max(n_positive, 1)
    negative_means = (sums - positive_sums)[is_selected] / max(
        n_samples - n_positive, 1
    )
    smoothing = 0.25 / n_samples
    ratios = (positive_means + smoothing) / (negative_means + smoothing)
    return encoded.dictionary.to_numpy()[is_selected], np.log(ratios)


def _build_sparse_entries(
    texts: pa.ListArray, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return all occurrences of `features` as COO arrays: text index, feature index and value."""
    text_features, values = texts.flatten().flatten()
    columns = pc.index_in(text_features, pa.array(features))
    matched_indices = pc.indices_nonzero(columns.is_valid()).to_numpy().astype(np.int64)
    rows = (
        pc.list_value_length(texts)
        .to_numpy()
        .cumsum()
        .searchsorted(matched_indices, "right")
    )
    return (
        rows,
        columns.drop_null().to_numpy().astype(np.int64),
        values.to_numpy()[matched_indices],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    value, gradient = objective(point)
    history = deque(maxlen=10)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )

        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if value - trial[0] <= 1e-5 * max(value, 1):
            return point + direction
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
