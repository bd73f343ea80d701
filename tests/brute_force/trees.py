"""Reference decision trees that exhaustively evaluate the loss of every candidate split."""

import numpy as np


def gini(y):
    proportions = np.unique(y, return_counts=True)[1] / len(y)
    return 1 - proportions @ proportions


def entropy(y):
    proportions = np.unique(y, return_counts=True)[1] / len(y)
    return float(proportions @ np.log2(1 / proportions))


def variance(y):
    return float(np.var(y - y[0]))


def median_deviation(y):
    return float(np.abs(y - np.median(y)).mean())


def majority(y):
    return int(np.bincount(y.astype(int)).argmax())


def split_losses(values, y, impurity):
    """Return (loss, largest left value, smallest right value) for every split of one feature."""
    order = np.argsort(values)
    values, y, n = values[order], y[order], len(y)
    split_indices = np.flatnonzero(np.diff(values)) + 1
    if impurity is variance:
        left_sums = np.cumsum(y - y.mean())[split_indices - 1]
        losses = variance(y) - left_sums**2 / (split_indices * (n - split_indices))
    else:
        losses = [
            (i * impurity(y[:i]) + (n - i) * impurity(y[i:])) / n for i in split_indices
        ]
    return list(zip(losses, values[split_indices - 1], values[split_indices]))


def grow(x, y, impurity, estimate, depth, min_rows=6, midpoints=False, node_id=1):
    """Fit a tree and return {node ID: (row count, impurity, feature, threshold, prediction)}."""
    node_impurity = impurity(y)
    nodes = {node_id: (len(y), node_impurity, None, None, estimate(y))}
    if depth == 0 or len(y) < min_rows or node_impurity == 0:
        return nodes
    tolerance = 1e-9 * node_impurity if impurity is variance else 1e-12
    splits = [
        (f, *split)
        for f in range(x.shape[1])
        for split in split_losses(x[:, f], y, impurity)
    ]
    min_loss = min((split[1] for split in splits), default=node_impurity)
    if min_loss >= node_impurity - tolerance:
        return nodes
    feature, _, low, high = next(
        split for split in splits if split[1] <= min_loss + tolerance
    )
    nodes[node_id] = (
        len(y),
        node_impurity,
        feature,
        float((low + high) / 2 if midpoints else low),
        estimate(y),
    )
    for child_id, mask in enumerate(
        [x[:, feature] <= low, x[:, feature] > low], start=2 * node_id
    ):
        nodes |= grow(
            x[mask],
            y[mask],
            impurity,
            estimate,
            depth - 1,
            min_rows,
            midpoints,
            child_id,
        )
    return nodes


def predict(nodes, x, depth=99, node_id=1):
    _, _, feature, threshold, value = nodes[node_id]
    if feature is None or depth == 0:
        return np.full(len(x), value)
    left, right = (
        predict(nodes, x, depth - 1, 2 * node_id + offset) for offset in (0, 1)
    )
    return np.where(x[:, feature] <= threshold, left, right)


def node_rows(nodes, feature_names):
    """Convert nodes to rows in the column order of the library's node tables."""
    return [
        (
            node_id,
            node_id.bit_length() - 1,
            row_count,
            impurity,
            None if f is None else feature_names[f],
            threshold,
            value,
        )
        for node_id, (row_count, impurity, f, threshold, value) in nodes.items()
    ]


def boost(x, y, residual_fn, depth, trees, points):
    """Fit gradient-boosted trees and return staged scores for ``points``, keyed by tree count."""
    train_scores = np.zeros(len(y))
    eval_scores = np.zeros(len(points))
    staged_scores = {}
    for num_trees in range(1, trees + 1):
        tree = grow(
            x,
            residual_fn(y, train_scores),
            variance,
            np.mean,
            depth,
            min_rows=5,
            midpoints=True,
        )
        train_scores = train_scores + 0.1 * predict(tree, x)
        staged_scores[num_trees] = eval_scores = eval_scores + 0.1 * predict(
            tree, points
        )
    return staged_scores
