"""Fit small dense linear models with Newton's method. The last weight is the bias term."""

import numpy as np

MAX_STEPS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fit a support vector machine to +1/-1 labels with squared hinge loss, solved in the primal (Chapelle, 2007)."""
    X = _with_bias(features)
    weights, support = None, np.ones(len(X), bool)
    for _ in range(MAX_STEPS):
        X_weighted = X[support] * np.sqrt(costs[support])[:, None]
        weights = np.linalg.solve(
            X_weighted.T @ X_weighted + np.eye(X.shape[1]),
            X[support].T @ (costs * labels)[support],
        )
        violates_margin = labels * (X @ weights) < 1
        if (violates_margin == support).all():
            break
        support = violates_margin
    return weights


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, strength: float
) -> np.ndarray:
    """Fit logistic regression with L2 regularization toward the ``prior`` weights, which dominate when data is scarce."""
    X, weights = _with_bias(features), prior

    def loss(candidate: np.ndarray) -> float:
        logits = X @ candidate
        return (np.logaddexp(0, logits) - targets * logits).sum() + strength / 2 * (
            (candidate - prior) ** 2
        ).sum()

    for _ in range(MAX_STEPS):
        probs = sigmoid(X @ weights)
        hessian = (X.T * probs * (1 - probs)) @ X + strength * np.eye(len(prior))
        step = np.linalg.solve(
            hessian, X.T @ (probs - targets) + strength * (weights - prior)
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights


def _with_bias(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
