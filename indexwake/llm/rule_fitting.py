"""Fit a sparse rule ensemble to a sample with RuleFit (Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules, one for the path to each node.
L1-regularized (lasso) logistic regression then shrinks most rule weights to zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_THRESHOLDS = 255
_MIN_LEAF_SIZE = 3
_MIN_SPLIT_GAIN = 0.5
_SHRINKAGE = 0.2
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.5
_TOLERANCE = 1e-5


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: int
    above: bool
    threshold: float


Path = tuple[Condition, ...]


def evaluate_rule(path: Path, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every condition in ``path``."""
    mask = np.ones(len(features), bool)
    for feature, above, threshold in path:
        mask &= (features[:, feature] > threshold) == above
    return mask


def generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Path]:
    """Return boosted tree paths, keeping only the shortest of those that select the same rows."""
    rng = np.random.default_rng(seed)
    thresholds = [_get_candidate_thresholds(column) for column in features.T]
    bins = [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(thresholds, features.T)
    ]
    margins = np.full(len(labels), log_odds(labels))

    def choose_split(rows: np.ndarray) -> tuple[float, int, float]:
        splits = [(0.0, 0, 0.0)]
        for feature in rng.permutation(len(bins))[
            : 1 + int(_FEATURE_SHARE * len(bins))
        ]:
            gain, split_bin = _find_best_split(
                bins[feature][rows], residuals[rows], hessians[rows]
            )
            if gain:
                values = features[rows, feature]
                is_left = bins[feature][rows] <= split_bin
                midpoint = (values[is_left].max() + values[~is_left].min()) / 2
                splits.append((gain, int(feature), float(midpoint)))
        return max(splits)

    def grow_tree(path: Path, rows: np.ndarray) -> Iterator[Path]:
        gain, feature, threshold = (
            choose_split(rows) if len(path) < depth else (0, 0, 0)
        )
        if gain < _MIN_SPLIT_GAIN:
            leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
            margins[evaluate_rule(path, features)] += _SHRINKAGE * leaf_value
            return
        for above in (False, True):
            child_path = (*path, Condition(feature, above, threshold))
            yield child_path
            yield from grow_tree(
                child_path, rows[(features[rows, feature] > threshold) == above]
            )

    paths = []
    for _ in range(trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        paths += grow_tree((), np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE))

    longest_first = sorted(paths, key=len, reverse=True)
    paths_by_mask = {
        np.packbits(evaluate_rule(path, features)).tobytes(): path
        for path in longest_first
    }
    return sorted(paths_by_mask.values(), key=len)


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimizing mean log loss plus ``penalty`` times the L1 norm.

    ``design_matrix`` is boolean. Duplicate rows are merged, then accelerated proximal gradient
    descent with restarts runs until the optimality conditions hold.
    """
    packed = np.packbits(design_matrix, axis=1)
    _, unique_indices, group_ids = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    sample_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    means = sample_weights @ design_matrix[unique_indices]
    rows = np.column_stack(
        [np.ones(len(unique_indices)), design_matrix[unique_indices] - means]
    )

    step_size = 4 / np.linalg.eigvalsh(rows.T @ (rows * sample_weights[:, None]))[-1]
    soft_thresholds = np.r_[0, np.full(len(means), step_size * penalty)]
    weights = lookahead = np.r_[log_odds(labels), np.zeros(len(means))]
    momentum_steps = 0
    while True:
        updated = lookahead - step_size * (
            rows.T @ (sample_weights * _sigmoid(rows @ lookahead) - positive_weights)
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - soft_thresholds, 0)
        if np.abs(updated - lookahead).max() < _TOLERANCE * step_size:
            return float(updated[0] - means @ updated[1:]), updated[1:]
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _get_candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantiles plus the values just below the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    gap_starts = distinct[np.argsort(np.diff(distinct))[-_MAX_THRESHOLDS:]]
    quantiles = np.quantile(values, np.linspace(0, 1, _MAX_THRESHOLDS), method="lower")
    return np.union1d(quantiles, gap_starts)


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the maximum second-order split gain and the bin to split after."""
    cum_counts, cum_residuals, cum_hessians = (
        np.cumsum(np.bincount(bins, weights, minlength=1))
        for weights in (None, residuals, hessians)
    )
    gains = (
        cum_residuals**2 / (cum_hessians + 1)
        + (cum_residuals[-1] - cum_residuals) ** 2
        / (cum_hessians[-1] - cum_hessians + 1)
        - cum_residuals[-1] ** 2 / (cum_hessians[-1] + 1)
    )
    gains[np.minimum(cum_counts, cum_counts[-1] - cum_counts) < _MIN_LEAF_SIZE] = 0
    return float(gains.max()), int(gains.argmax())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
