"""Sparse multinomial logistic regression by follow-the-regularised-leader (McMahan, KDD 2013)."""

from typing import NamedTuple, Self

import numpy as np


class Ftrl(NamedTuple):
    """FTRL-Proximal with per-coordinate learning rates and an elastic-net penalty.

    The state has two accumulators per feature and class: `sums[0]` for adjusted gradients and
    `sums[1]` for squared gradients. Weights are derived from them in closed form, and are exactly
    zero where `abs(sums[0]) <= l1`.
    """

    sums: np.ndarray
    l1: float
    l2: float
    learning_rate: float = 0.5
    smoothing: float = 0.1

    @classmethod
    def untrained(cls, n_features: int, n_classes: int, l1: float, l2: float) -> Self:
        return cls(np.zeros((2, n_features, n_classes), np.float32), l1, l2)

    def weights(self) -> np.ndarray:
        return self._solve(*self.sums)

    def learn(
        self, features: np.ndarray, values: np.ndarray, label: int, sample_weight: float
    ) -> None:
        """Apply one update for an example's cross-entropy loss. `features` must be distinct."""
        linear, squared = self.sums.take(features, axis=1)
        weights = self._solve(linear, squared)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, sample_weight * error)
        new_squared = squared + gradient**2
        sigma = (np.sqrt(new_squared) - np.sqrt(squared)) / self.learning_rate
        self.sums[0, features] = linear + gradient - sigma * weights
        self.sums[1, features] = new_squared

    def _solve(self, linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        quadratic = (self.smoothing + np.sqrt(squared)) / self.learning_rate + self.l2
        return (np.clip(linear, -self.l1, self.l1) - linear) / quadratic


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the temperature that minimizes cross-entropy on held-out data (Guo et al., ICML 2017).

    Labels are smoothed with one pseudo-example per class; otherwise a model with no errors would
    be pushed to 100% confidence. The loss is convex in the inverse temperature, so the minimum is
    found by bisection on its derivative.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = np.sqrt(low * high)
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(mid)
