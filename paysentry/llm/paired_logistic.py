"""Sparse logistic regression with a penalty on the score differences within pairs of inputs."""

from dataclasses import dataclass

import numpy as np

# A small L2 penalty spreads weight evenly across words that always co-occur.
_RIDGE = 0.05
_MAX_STEPS = 1_000
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])

    def curvature(self, extra: float = 0.0) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix, adding `extra` to each row's L1 norm."""
        row_norms = np.bincount(self.row, np.abs(self.value), self.shape[0]) + extra
        return np.bincount(
            self.column, np.abs(self.value) * row_norms[self.row], self.shape[1]
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    l1_penalty: float,
    pair_penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit the model and return its intercept and non-negative weights w.

    Minimizes log loss + l1_penalty * |w| + pair_penalty * |pair_diffs @ w|^2 using accelerated
    proximal gradient descent with restarts and a per-weight step size. An all-zero pseudo-example
    of each label, weighted 0.5, keeps the intercept finite.
    """
    features_t = features.transposed()
    pair_diffs_t = pair_diffs.transposed()
    hessian_bound = np.append(
        features.curvature(extra=1) / 4
        + 2 * pair_penalty * pair_diffs.curvature()
        + _RIDGE,
        (len(features.row) + len(labels) + 1) / 4,
    )
    lower_bounds = np.append(np.zeros(features.shape[1]), -np.inf)

    def compute_gradient(weights: np.ndarray, intercept: float) -> np.ndarray:
        error = logistic(features.times(weights) + intercept) - labels
        penalty_grad = 2 * pair_penalty * pair_diffs_t.times(pair_diffs.times(weights))
        penalty_grad = penalty_grad + _RIDGE * weights + l1_penalty
        return np.append(
            features_t.times(error) + penalty_grad,
            error.sum() + logistic(intercept) - 0.5,
        )

    params = lookahead = np.zeros(len(hessian_bound))
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        unprojected = (
            lookahead - compute_gradient(lookahead[:-1], lookahead[-1]) / hessian_bound
        )
        prev_params = params
        params = np.maximum(unprojected, lower_bounds)
        scaled_step = (params - lookahead) * hessian_bound
        if np.abs(scaled_step).max() < _CONVERGENCE_TOLERANCE:
            break
        momentum_steps = (
            momentum_steps + 1 if scaled_step @ (params - prev_params) > 0 else 0
        )
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - prev_params
        )
    return float(params[-1]), params[:-1]
