"""Probability calibration for raw classifier scores."""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-12


class LogisticCalibrator(NamedTuple):
    """A logistic model over a classifier's vote score and any additional features."""

    slopes: np.ndarray
    intercept: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each row."""
        return _logistic(features @ self.slopes + self.intercept)


def fit_platt_scaling(
    features: np.ndarray, is_positive: np.ndarray
) -> LogisticCalibrator:
    """Fit a logistic calibrator, smoothing the targets to keep the weights finite (Platt, 1999).

    The first column is the vote score. The other coefficients have a standard normal prior, so those features
    contribute only where they correct the vote's errors. With no positive examples, the model always predicts 0.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if not n_positive:
        return LogisticCalibrator(np.zeros(features.shape[1]), -np.inf)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([np.ones(len(features)), features])
    l2_penalty = (np.arange(inputs.shape[1]) >= 2).astype(float)

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - targets @ log_odds
            + l2_penalty @ weights**2 / 2
        )

    weights, improvement = np.zeros(inputs.shape[1]), np.inf
    while improvement > _TOLERANCE * len(inputs):
        fitted = _logistic(inputs @ weights)
        hessian = (inputs.T * (fitted * (1 - fitted))) @ inputs + np.diag(l2_penalty)
        step = np.linalg.lstsq(
            hessian, inputs.T @ (fitted - targets) + l2_penalty * weights, rcond=None
        )[0]
        while (improvement := loss(weights) - loss(weights - step)) < 0:
            step /= 2
        weights -= step
    return LogisticCalibrator(weights[1:], float(weights[0]))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
