"""Sparse multinomial logistic regression, for fitting small classifiers on a bounded sample.

Class 0 is the reference class, with its logit fixed at 0. For a row with no features, the other
logits equal the intercepts.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from bidwright.llm.arrays import find_run_offsets

_MAX_STEPS = 300
_STEPS_REMEMBERED = 8
_TOLERANCE = 1e-6


class SparseRows:
    """Sparse matrix in coordinate (COO) format, sorted by row."""

    def __init__(self, rows, columns, values, shape: tuple[int, int]):
        order = np.argsort(rows, kind="stable")
        self.shape = shape
        self._rows = np.asarray(rows, int)[order]
        self._columns = np.asarray(columns, int)[order]
        self._values = np.asarray(values, float)[order]
        self._starts = find_run_offsets(self._rows)[:-1]

    def transposed(self) -> "SparseRows":
        """Return the transpose of this matrix."""
        return SparseRows(self._columns, self._rows, self._values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        terms = dense.take(self._columns, axis=0) * self._values[:, None]
        product = np.zeros((self.shape[0], dense.shape[1]))
        product[self._rows[self._starts]] = np.add.reduceat(terms, self._starts)
        return product


@dataclass(frozen=True)
class Logistic:
    """Logistic regression model with feature weights and an intercept per non-reference class."""

    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return each row's log odds relative to the reference class."""
        return features @ self.weights + self.intercepts

    def refit(
        self,
        features: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        l2: float,
        min_weight: float = -np.inf,
    ) -> "Logistic":
        """Fit a new model, regularised towards this one.

        Minimises the weighted sum of log losses plus `l2 / 2` times the squared distance from this
        model's parameters. `min_weight` is a lower bound on feature weights, but not intercepts.
        """
        prior = np.vstack([self.weights, self.intercepts])
        one_hot = labels[:, None] == np.arange(len(self.intercepts) + 1)
        features_t = features.transposed()

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            probs = logits_to_probabilities(features @ params[:-1] + params[-1])
            delta = params - prior
            residuals = (probs - one_hot)[:, 1:] * sample_weights[:, None]
            loss = l2 / 2 * (delta**2).sum() - sample_weights @ np.log(
                probs[one_hot] + 1e-300
            )
            return (
                loss,
                np.vstack([features_t @ residuals, residuals.sum(axis=0)]) + l2 * delta,
            )

        lower_bounds = np.full_like(prior, min_weight)
        lower_bounds[-1] = -np.inf
        params = _minimise_lbfgs(objective, prior, lower_bounds)
        return Logistic(params[:-1], params[-1])


def logits_to_probabilities(logits: np.ndarray) -> np.ndarray:
    """Return softmax probabilities for all classes, including the reference class."""
    logits = np.pad(logits, ((0, 0), (1, 0)))
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _minimise_lbfgs(
    objective: Callable, x: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimise `objective` with projected L-BFGS, fixing variables whose lower bound is active."""
    (loss, gradient), history = objective(x), deque(maxlen=_STEPS_REMEMBERED)
    for _ in range(_MAX_STEPS):
        is_free = (x > lower_bounds) | (gradient < 0)
        direction, alphas = gradient * is_free, []
        for delta_x, delta_grad in reversed(history):
            alphas.append((delta_x * direction).sum() / (delta_x * delta_grad).sum())
            direction -= alphas[-1] * delta_grad
        if history:
            direction *= (history[-1][0] * history[-1][1]).sum() / (
                history[-1][1] ** 2
            ).sum()
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - (delta_grad * direction).sum() / (delta_x * delta_grad).sum()
            ) * delta_x
        for n_backtracks in range(40):
            new_x = np.maximum(x - direction * is_free / 2**n_backtracks, lower_bounds)
            new_loss, new_gradient = objective(new_x)
            if new_loss <= loss + 0.1 * (gradient * (new_x - x)).sum():
                break
        if loss - new_loss <= _TOLERANCE * loss:
            break
        history.append((new_x - x, (new_gradient - gradient) * is_free))
        x, loss, gradient = new_x, new_loss, new_gradient
    return x
