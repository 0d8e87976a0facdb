"""Tree ensembles fitted on aggregated counts per cell.

Rows with identical inputs are equivalent for a tree, so Spark aggregates the bars into counts of up and non-up
moves per cell and a task fits on those. This makes the training cost independent of the number of bars. Every
function fits a batch of models on the same cells; the first axis of its arrays is the batch dimension.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

FOREST_TREES = 100

# L2 penalty on boosted leaf weights, minimum hessian sum per leaf, and minimum split gain.
_LEAF_PENALTY = 1.0
_MIN_LEAF_HESSIAN = 1.0
_MIN_GAIN = 1e-6


class BoostingSettings(NamedTuple):
    """Hyperparameters for second-order gradient boosting with log loss (Chen and Guestrin, 2016)."""

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0


class Trees(NamedTuple):
    """Complete binary trees in level order. A cell goes right if its bin for ``feature`` exceeds ``last_left``."""

    feature: np.ndarray
    last_left: np.ndarray
    leaf: np.ndarray


class BoostedModels(NamedTuple):
    """A batch of boosted models: initial log-odds, trees per boosting round, and final log-odds per cell."""

    intercept: np.ndarray
    rounds: list[Trees]
    scores: np.ndarray


def flag_bins(cells: np.ndarray, mask: int) -> np.ndarray:
    """Return a binary matrix with one row per cell and one column per flag in ``mask``."""
    return (
        cells[:, None]
        >> np.array([bit for bit in range(mask.bit_length()) if mask >> bit & 1])
        & 1
    )


def cell_indices(cells: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Pack each cell's masked bits into a dense index, so rules with the same number of flags share indices."""
    indices = np.zeros_like(cells)
    width = np.zeros_like(masks)
    for bit in range(int(masks.max(initial=0)).bit_length()):
        indices |= (cells >> bit & 1) << width
        width += masks >> bit & 1
    return indices


def log_odds(up_counts: np.ndarray, down_counts: np.ndarray) -> np.ndarray:
    """Return smoothed log-odds, positive exactly when up moves are the majority. Adding 0.5 keeps them finite."""
    return np.log((up_counts + 0.5) / (down_counts + 0.5))


def fit_boosted_classifiers(
    bins: np.ndarray,
    up_counts: np.ndarray,
    down_counts: np.ndarray,
    settings: Sequence[BoostingSettings],
    rng: np.random.Generator,
) -> BoostedModels:
    """Fit one boosted classifier per entry in ``settings``, each on its own counts."""
    n_rounds, depth, learning_rate, subsample, colsample = (
        np.array(values)[:, None] for values in zip(*settings)
    )
    n_columns = np.maximum(1, np.floor(colsample * bins.shape[1]))
    intercept = log_odds(up_counts.sum(axis=1), down_counts.sum(axis=1))
    scores = np.repeat(intercept[:, None], len(bins), axis=1)
    rounds = []
    for round_idx in range(n_rounds.max()):
        sampled_ups, sampled_downs = (
            rng.binomial((up_counts, down_counts), subsample)
            if subsample.min() < 1
            else (up_counts, down_counts)
        )
        sampled_counts = sampled_ups + sampled_downs
        feature_mask = (
            _random_ranks(rng.random((len(settings), bins.shape[1]))) < n_columns
        )[:, None, :]
        up_prob = 1 / (1 + np.exp(-scores))
        trees, leaf_indices = _grow_trees(
            bins,
            residual=sampled_ups - sampled_counts * up_prob,
            hessian=sampled_counts * up_prob * (1 - up_prob),
            depth=depth,
            penalty=_LEAF_PENALTY,
            admit=lambda gain, feature_mask=feature_mask: feature_mask
            & (gain > _MIN_GAIN),
        )
        trees = trees._replace(leaf=trees.leaf * learning_rate * (round_idx < n_rounds))
        scores += np.take_along_axis(trees.leaf, leaf_indices, axis=1)
        rounds.append(trees)
    return BoostedModels(intercept, rounds, scores)


def fit_boosted_returns(
    bins: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> np.ndarray:
    """Fit squared-error boosted trees on per-cell row counts and return sums, and predict each cell's return."""
    means = sums / np.maximum(counts, 1)
    # Normalise by the largest absolute cell mean so the minimum split gain is independent of the scale of returns.
    scale = np.abs(means).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    sums = sums / scale
    depth = np.full((len(counts), 1), settings.max_depth)
    scores = np.repeat(
        (sums.sum(axis=1) / np.maximum(counts.sum(axis=1), 1))[:, None],
        len(bins),
        axis=1,
    )
    for _ in range(settings.n_estimators):
        residuals = sums - counts * scores
        trees, leaf_indices = _grow_trees(
            bins, residuals, counts, depth, _LEAF_PENALTY, lambda gain: gain > _MIN_GAIN
        )
        scores += settings.learning_rate * np.take_along_axis(
            trees.leaf, leaf_indices, axis=1
        )
    return scores * scale


def fit_forest_probabilities(
    bins: np.ndarray,
    up_counts: np.ndarray,
    down_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit one random forest of fully grown trees (Breiman, 2001) and return each cell's up-move probability.

    Multinomial sampling from the counts is equivalent to bootstrapping the rows.
    """
    counts = np.concatenate([up_counts, down_counts])
    sampled_ups, sampled_downs = np.hsplit(
        rng.multinomial(counts.sum(), counts / counts.sum(), FOREST_TREES), 2
    )
    max_features = max(1, int(np.sqrt(bins.shape[1])))

    def sample_split_features(gain: np.ndarray) -> np.ndarray:
        splittable = np.isfinite(gain)
        return splittable & (
            _random_ranks(rng.random(gain.shape) - splittable) < max_features
        )

    full_depth = np.full((FOREST_TREES, 1), bins.max(axis=0).sum())
    trees, leaf_indices = _grow_trees(
        bins,
        sampled_ups,
        sampled_ups + sampled_downs,
        full_depth,
        penalty=1e-9,
        admit=sample_split_features,
    )
    return np.take_along_axis(trees.leaf, leaf_indices, axis=1).mean(axis=0)


def _random_ranks(draws: np.ndarray) -> np.ndarray:
    return draws.argsort(axis=-1).argsort(axis=-1)


def _grow_trees(
    bins: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: np.ndarray,
    penalty: float,
    admit: Callable[[np.ndarray], np.ndarray],
) -> tuple[Trees, np.ndarray]:
    """Grow one histogram-based tree per model, and return the trees and each cell's leaf index.

    ``admit`` takes the best gain per model, node and feature, and returns a mask of eligible splits. A node with
    no eligible split sends all cells to its left child.
    """
    n_models, (n_cells, n_features), n_bins = (
        len(residual),
        bins.shape,
        int(bins.max()) + 1,
    )
    model = np.arange(n_models)[:, None]
    bin_offsets = np.arange(n_features) * n_bins + bins
    weights = [np.repeat(values.ravel(), n_features) for values in (residual, hessian)]
    node = np.zeros((n_models, n_cells), dtype=np.int64)
    features, thresholds = [], []
    n_levels = max(1, min(depth.max(), bins.max(axis=0).sum()))
    for level in range(n_levels):
        shape = (n_models, 2**level, n_features, n_bins)
        hist_indices = (
            (model * 2**level + node)[:, :, None] * n_features * n_bins + bin_offsets
        ).ravel()
        left_r, left_h = (
            np.bincount(hist_indices, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=3)
            for values in weights
        )
        total_r = left_r[..., -1:]
        total_h = left_h[..., -1:]
        right_r = total_r - left_r
        right_h = total_h - left_h
        gain = (
            left_r**2 / (left_h + penalty)
            + right_r**2 / (right_h + penalty)
            - total_r**2 / (total_h + penalty)
        )
        gain[np.minimum(left_h, right_h) < _MIN_LEAF_HESSIAN] = -np.inf
        eligible = admit(gain.max(axis=3)) & (level < depth)[:, :, None]
        best_split = (
            np.where(eligible[..., None], gain, -np.inf)
            .reshape(n_models, 2**level, -1)
            .argmax(axis=2)
        )
        features.append(best_split // n_bins)
        thresholds.append(
            np.where(eligible.any(axis=2), best_split % n_bins, n_bins - 1)
        )
        node = 2 * node + (
            bins[np.arange(n_cells), features[-1][model, node]]
            > thresholds[-1][model, node]
        )
    leaves = (model * 2**n_levels + node).ravel()
    leaf_r, leaf_h = (
        np.bincount(leaves, values.ravel(), n_models * 2**n_levels)
        for values in (residual, hessian)
    )
    return (
        Trees(
            np.hstack(features),
            np.hstack(thresholds),
            (leaf_r / (leaf_h + penalty)).reshape(n_models, -1),
        ),
        node,
    )
