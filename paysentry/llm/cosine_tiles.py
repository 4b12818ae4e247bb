"""Tiled search for pairs with high cosine similarity between two blocks of vectors.

Unit vectors are projected onto principal axes. After any number of leading axes, the cosine is at
most the partial dot product plus the product of the two residual norms. A row or column is pruned
from a tile as soon as this upper bound falls below the threshold for all of its pairs.
"""

from collections.abc import Iterator

import numpy as np

_TILE_ROWS = 512
_AXES_PER_STEP = 16
# Bounds are computed in float32; this tolerance is well above their worst-case rounding error.
BOUND_SLACK = 1e-4


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so squaring cannot overflow."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponent)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CosineTiles:
    """Tiled cosine search index. `axes` has orthonormal columns, highest variance first."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self._vectors = rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        projected = self._vectors @ axes / self._norms[:, None]
        self._steps = []
        residual_sq = np.ones(len(vectors))
        prev_residual_norm = np.zeros(len(vectors))
        for start in range(0, axes.shape[1], _AXES_PER_STEP):
            coords = projected[:, start : start + _AXES_PER_STEP]
            residual_sq = np.maximum(residual_sq - np.square(coords).sum(axis=1), 0)
            self._steps.append(
                np.column_stack(
                    [coords, np.sqrt(residual_sq), prev_residual_norm]
                ).astype("f4")
            )
            prev_residual_norm = np.sqrt(residual_sq)

    def links(
        self, left: np.ndarray, right: np.ndarray | None, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's matching pairs between two arrays of row indices, or within `left`."""
        candidates = left if right is None else right
        for i in range(0, len(left), _TILE_ROWS):
            for j in range(i if right is None else 0, len(candidates), _TILE_ROWS):
                a, b = self._tile(
                    left[i : i + _TILE_ROWS], candidates[j : j + _TILE_ROWS], threshold
                )
                unique_pairs = a < b if right is None and i == j else slice(None)
                if len(a[unique_pairs]):
                    yield a[unique_pairs], b[unique_pairs]

    def _tile(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        upper_bound = None
        for step in self._steps:
            # One matmul adds these axes and the new residual term, and subtracts the previous one.
            right = step[columns]
            right[:, -1] *= -1
            delta = step[rows] @ right.T
            upper_bound = (
                delta if upper_bound is None else np.add(upper_bound, delta, out=delta)
            )
            row_mask = upper_bound.max(axis=1) >= threshold - BOUND_SLACK
            if not row_mask.any():
                return rows[:0], columns[:0]
            if row_mask.mean() < 0.75:
                rows = rows[row_mask]
                upper_bound = upper_bound[row_mask]
                column_mask = upper_bound.max(axis=0) >= threshold - BOUND_SLACK
                columns = columns[column_mask]
                upper_bound = upper_bound[:, column_mask]
        dot_products = self._vectors[rows] @ self._vectors[columns].T
        a, b = np.nonzero(
            dot_products / np.outer(self._norms[rows], self._norms[columns])
            >= threshold
        )
        return rows[a], columns[b]
