"""Newton's method for L2-regularized logistic regression.

The moving average features are unscaled and nearly collinear, so gradient methods need many iterations,
each a full pass over the data. Newton's method needs about ten. With eight features the Hessian is only
81 sums, which can be computed per partition and then combined.

An example matrix has one row per example: the features, a 1 for the intercept, and the target.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 2000

# Relative convergence tolerance: stop when a step's expected decrease is at most this fraction of the objective.
TOLERANCE = 1e-11


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def loss_sums(examples: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the log loss, gradient and Hessian as one flat array. Results are additive across disjoint batches."""
    inputs = examples[:, :-1]
    targets = examples[:, -1]
    logits = inputs @ coefficients
    probabilities = sigmoid(logits)
    loss = np.logaddexp(0, (1 - 2 * targets) * logits).sum()
    hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
    return np.concatenate([[loss], (probabilities - targets) @ inputs, hessian.ravel()])


@dataclass(frozen=True)
class Penalty:
    """Quadratic penalty on the coefficients `w`: `(w - centre) @ stiffness @ (w - centre) / 2`."""

    centre: np.ndarray
    stiffness: np.ndarray

    @classmethod
    def ridge(cls, n_features: int, c: float = 1.0) -> "Penalty":
        """Create the L2 penalty `sum(weights ** 2) / (2 * c)`. The intercept is not penalized."""
        return cls(np.zeros(n_features + 1), np.diag([1 / c] * n_features + [0.0]))


class NewtonOptimizer:
    """Newton optimizer with backtracking. Call `observe` with the `loss_sums` evaluated at `trial` until `done`."""

    def __init__(self, penalty: Penalty):
        self.penalty = penalty
        self.trial = self.coefficients = penalty.centre
        self.hessian = penalty.stiffness
        self.objective = np.inf
        self.done = False
        self._iterations = 0
        self._promised = 0.0

    def observe(self, sums: np.ndarray) -> None:
        n_coefficients = len(self.trial)
        offset = self.trial - self.penalty.centre
        penalty_gradient = self.penalty.stiffness @ offset
        objective = sums[0] + offset @ penalty_gradient / 2
        if objective < self.objective:
            self.coefficients, self.objective = self.trial, objective
            self.hessian = (
                sums[n_coefficients + 1 :].reshape(n_coefficients, n_coefficients)
                + self.penalty.stiffness
            )
            gradient = sums[1 : n_coefficients + 1] + penalty_gradient
            step = _solve_scaled(self.hessian, -gradient)
            self._promised = -(gradient @ step) / 2
        else:
            step = (self.trial - self.coefficients) / 4
            self._promised /= 4
        self.trial = self.coefficients + step
        self._iterations += 1
        self.done = (
            self._promised <= TOLERANCE * self.objective
            or self._iterations >= MAX_ITERATIONS
        )


def _solve_scaled(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve `hessian @ x = rhs` with diagonal scaling, since prices and returns differ by many orders of magnitude."""
    scale = np.sqrt(np.diag(hessian)).clip(min=1e-100)
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), rhs / scale, rcond=1e-15)[0]
        / scale
    )
