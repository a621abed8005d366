"""Sparse multinomial logistic regression trained with follow-the-regularised-leader, and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The unique feature indices of an example, and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) with elastic net regularisation.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A weight stays
    exactly zero while the magnitude of its accumulated gradient is at most ``l1``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 4

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train online on the examples in order, and return a weight matrix of shape (features, classes)."""
        linear = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(examples, labels, strict=True):
                old_sq_sum = grad_sq_sum[features]
                weights = self._weights(linear[features], old_sq_sum)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
                linear[features] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        return self._weights(linear, grad_sq_sum)

    def _weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (np.clip(linear, -self.l1, self.l1) - linear) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the maximum-likelihood softmax temperature between 1/20 and 20.

    Labels are smoothed by 1 / (n + 2), as in Platt scaling, so that a perfectly classified sample doesn't
    push all scores to one. Returns 1 if there are no labels.
    """
    n_samples, n_classes = logits.shape
    if not n_samples:
        return 1.0
    smoothing = 1 / (n_samples + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    low, high = 1 / 20, 20.0
    # The loss is convex in the inverse temperature, so bisection on its derivative finds the minimum.
    for _ in range(40):
        temperature = (low * high) ** 0.5
        is_overconfident = (
            (softmax(logits / temperature) - targets) * logits
        ).sum() > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature
