"""Reference linear models, fitted directly on in-memory rows with NumPy."""

import numpy as np


def minmax_scale(values, train_values):
    train_min = train_values.min(axis=0)
    train_range = np.ptp(train_values, axis=0)
    return np.where(
        train_range > 0,
        (values - train_min) / np.where(train_range > 0, train_range, 1),
        0,
    )


def ridge(x, y, alpha):
    augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(augmented, np.append(y - y.mean(), np.zeros(x.shape[1])))[
        0
    ]
    return weights, y.mean() - x.mean(axis=0) @ weights


def lasso(x, y, alpha):
    """Fit lasso by proximal gradient descent, scaling each feature's step by inverse variance."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    xy_cov = centred.T @ y / len(y)
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    step = 1 / np.linalg.eigvalsh(gram / np.outer(std, std))[-1] / std**2
    weights = np.zeros(x.shape[1])
    while True:
        new_weights = weights - step * (gram @ weights - xy_cov)
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step * alpha, 0
        )
        if np.abs(new_weights - weights).max() < 1e-14:
            return new_weights, y.mean() - x.mean(axis=0) @ new_weights
        weights = new_weights


def fold_errors(x, y, solver, alpha):
    errors = []
    for val_idx in np.array_split(np.arange(len(y)), 10):
        weights, intercept = solver(
            np.delete(x, val_idx, axis=0), np.delete(y, val_idx), alpha
        )
        errors.append(np.mean((x[val_idx] @ weights + intercept - y[val_idx]) ** 2))
    return errors


def assert_softmax_optimum(features, labels, probs, is_train, penalty=1.0):
    """Assert the first-order optimality conditions of L2-regularised softmax regression.

    Each class's training residuals must sum to zero, and the weights they imply must reproduce
    the log-odds of every row up to an intercept.
    """
    residuals = (np.eye(probs.shape[1])[labels] - probs)[is_train]
    np.testing.assert_allclose(residuals.sum(axis=0), 0, atol=1e-3)
    weights = features[is_train].T @ residuals / penalty
    offsets = np.log(probs) - features @ weights
    intercepts = offsets - offsets.mean(axis=1, keepdims=True)
    assert np.ptp(intercepts, axis=0).max() < 0.01


def softmax_probabilities(x, labels, points):
    """Fit softmax regression (L2 penalty 1, Newton's method) and return probabilities at points."""
    design = np.column_stack([x, np.ones(len(x))])
    targets = np.eye(labels.max() + 1)[labels]
    weights = np.zeros((targets.shape[1], design.shape[1]))
    l2_penalty = np.tile(np.append(np.ones(x.shape[1]), 1e-9), len(weights))

    def predict_proba(rows):
        logits = rows @ weights.T
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    for _ in range(60):
        probs = predict_proba(design)
        gradient = ((probs - targets).T @ design).ravel() + l2_penalty * weights.ravel()
        jacobian = probs[:, :, None] * (np.eye(len(weights)) - probs[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", jacobian, design, design).reshape(
            weights.size, -1
        )
        step = np.linalg.solve(hessian + np.diag(l2_penalty), gradient)
        weights -= 0.5 * step.reshape(weights.shape)
    return predict_proba(np.column_stack([points, np.ones(len(points))]))
