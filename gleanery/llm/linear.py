"""Fit a linear classifier to a bounded sample of sparse rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_hinge_loss(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    n_features: int,
    cost: float = 4.0,
    tolerance: float = 0.1,
    max_epochs: int = 20,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Each row is a pair of unique feature indices and their values. Each step solves exactly for one row's dual variable.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (indices, values), label = rows[i], int(signed_labels[i])
            gradient = label * (float(weights.take(indices) @ values) + bias) - 1
            if (gradient < 0 and duals[i] < cost) or (gradient > 0 and duals[i] > 0):
                new_dual = min(
                    max(duals[i] - gradient / (float(values @ values) + 1), 0.0), cost
                )
                step, duals[i] = (new_dual - duals[i]) * label, new_dual
                weights[indices] += step * values
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights, bias


def fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept that map margins to probabilities of label 1.

    Targets are smoothed by class size, so the slope stays finite even when the classes are perfectly separable.
    """
    class_counts = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1,
        (class_counts[1] + 1) / (class_counts[1] + 2),
        1 / (class_counts[0] + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ design + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (sample_weights * (targets - predicted))
        ).clip(-1, 1)
    return float(coefficients[0]), float(coefficients[1])
