"""NumPy logistic regression fitted with Newton's method, used as a converged reference in tests."""

import numpy as np

from paysentry.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


class NewtonFit:
    def __init__(
        self, rows, numeric_features=NUMERIC_FEATURES, weights=None, penalty=0.0
    ):
        self.numbers = numeric_features
        self.values = sorted(
            {(c, r[c]) for r in rows for c in CATEGORICAL_FEATURES if r[c] is not None}
        )
        features = self._inputs(rows)
        self.mean = features.mean(axis=0)
        self.deviation = np.maximum(features.std(axis=0), 1e-12)
        design = self._design(rows)
        labels = extract_labels(rows)
        sample_weights = (
            np.full(len(rows), 1 / len(rows))
            if weights is None
            else weights / weights.sum()
        )
        ridge = np.diag([0.0] + [penalty + 1e-9] * features.shape[1])
        self.weights = np.zeros(design.shape[1])
        for _ in range(60):
            scores = logistic(design @ self.weights)
            gradient = (
                design.T @ (sample_weights * (scores - labels)) + ridge @ self.weights
            )
            hessian = (
                design.T * (sample_weights * scores * (1 - scores))
            ) @ design + ridge
            self.weights -= 0.7 * np.linalg.solve(hessian, gradient)

    def scores(self, rows):
        return logistic(self._design(rows) @ self.weights)

    def _inputs(self, rows):
        features = [
            [r[n] for n in self.numbers] + [r[c] == v for c, v in self.values]
            for r in rows
        ]
        return np.array(features, float)

    def _design(self, rows):
        scaled = (self._inputs(rows) - self.mean) / self.deviation
        return np.column_stack([np.ones(len(rows)), scaled])


def logistic(margins):
    return 1 / (1 + np.exp(-np.clip(margins, -700, 700)))


def extract_labels(rows):
    return np.array([row["fraud_label"] for row in rows])


def mean_loss(rows, scores, weights=None):
    likelihoods = np.where(extract_labels(rows) == 1, scores, 1 - np.asarray(scores))
    return np.average(-np.log(np.maximum(likelihoods, 1e-300)), weights=weights)


def pairwise_auc(rows, scores):
    labels = extract_labels(rows)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2
