"""Brute-force reference implementations used to verify the library's results."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np


def pairwise_auc(scores: Sequence[float], labels: Sequence[float]) -> float | None:
    """Compute the AUC by comparing every delayed row with every on-time row."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    delayed = scores[labels == 1, None]
    on_time = scores[None, labels == 0]
    if not delayed.size or not on_time.size:
        return None
    return float(np.mean(delayed > on_time) + np.mean(delayed == on_time) / 2)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def fit_ridge_logistic(
    features, labels, reg_param: float = 0.01
) -> tuple[float, np.ndarray]:
    """Return the exact ridge logistic intercept and coefficients, using Newton's method."""
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    scale = np.where(std > 0, std, np.inf)
    design = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    ridge = np.diag([0.0] + [reg_param] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = (design.T * (probs * (1 - probs))) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    coefficients = weights[1:] / scale
    return weights[0] - coefficients @ mean, coefficients


def fit_elastic_net_logistic(
    features, labels, reg_param: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    """Return the elastic net intercept and coefficients, using proximal gradient descent."""
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    scale = np.where(std > 0, std, np.inf)
    design = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    step = 4 * len(labels) / np.linalg.norm(design, 2) ** 2
    shrinkage = step * reg_param * (np.arange(design.shape[1]) > 0)
    weights = np.zeros(design.shape[1])
    for _ in range(5000):
        updated = weights - step * design.T @ (
            sigmoid(design @ weights) - labels
        ) / len(labels)
        thresholded = np.sign(updated) * np.maximum(
            abs(updated) - shrinkage * l1_ratio, 0
        )
        weights = thresholded / (1 + shrinkage * (1 - l1_ratio))
    coefficients = weights[1:] / scale
    return weights[0] - coefficients @ mean, coefficients


def assert_binomial(successes: int, trials: int, probability: float) -> None:
    """Assert that the count is within about five standard deviations of its expected value."""
    assert abs(successes - probability * trials) <= 2.5 * math.sqrt(trials) + 1


def assert_poisson(samples: Sequence[int], mean: float) -> None:
    """Assert that the sample sum and the frequency of each count fit a Poisson distribution."""
    expected_sum = mean * len(samples)
    assert abs(sum(samples) - expected_sum) <= 5 * math.sqrt(expected_sum) + 1
    observed = Counter(samples)
    for count in range(max(samples) + 5):
        expected = len(samples) * math.exp(
            count * math.log(mean) - mean - math.lgamma(count + 1)
        )
        assert abs(observed[count] - expected) <= 5 * math.sqrt(expected) + 5
