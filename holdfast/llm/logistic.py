"""L2-regularized logistic regression on a sparse matrix of bounded size, solved with Newton-CG."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

_MAX_NEWTON_STEPS = 25
_MAX_CG_STEPS = 15
_TOLERANCE = 1e-3


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def beside(self, dense: np.ndarray) -> Self:
        """Return a new matrix with the columns of `dense` appended on the right."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        entries = map(np.append, self[:3], (rows, columns + self.shape[1], dense))
        return CooMatrix(*entries, (self.shape[0], self.shape[1] + dense.shape[1]))

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `A @ vector`."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product `A.T @ vector`."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: CooMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the weights that minimize the sample-weighted log loss plus `l2_penalty / 2 * ||weights||^2`."""
    weights = np.zeros(features.shape[1])
    squared_features = features._replace(values=features.values**2)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features.times(candidate)
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * candidate @ candidate
        )

    def compute_newton_step() -> np.ndarray:
        probs = sigmoid(features.times(weights))
        curvature = sample_weights * probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda direction: features.transposed_times(
                curvature * features.times(direction)
            )
            + l2_penalty * direction,
            squared_features.transposed_times(curvature) + l2_penalty,
            features.transposed_times(sample_weights * (targets - probs))
            - l2_penalty * weights,
        )

    current_loss = compute_loss(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        step = compute_newton_step()
        while (new_loss := compute_loss(weights + step)) > current_loss:
            step /= 2
        weights += step
        if current_loss - new_loss <= _TOLERANCE * current_loss:
            break
        current_loss = new_loss
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_CG_STEPS):
        if sq_norm <= _TOLERANCE * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
