"""Probability calibration and threshold selection for raw model scores, using held-out data."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) to the margins and return the slope and intercept.

    Targets are smoothed away from 0 and 1, so the fit is finite even for separable classes.
    """
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    scores: np.ndarray, correct: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, above which predictions reach `precision`.

    If there is no such threshold, return infinity, which rejects every prediction.
    """
    order = np.argsort(scores, kind="stable")
    scores, correct = scores[order], correct[order]
    thresholds = np.append(0.5, scores[scores > 0.5])
    cutoff_indices = np.searchsorted(scores, thresholds, side="right")
    num_accepted = len(scores) - cutoff_indices
    num_correct = correct.sum() - np.append(0, np.cumsum(correct))[cutoff_indices]
    return float(
        thresholds[(num_accepted > 0) & (num_correct >= precision * num_accepted)].min(
            initial=np.inf
        )
    )
