"""A generalised additive model with pairwise interactions for binary classification.

Based on Lou, Caruana, Gehrke and Hooker 2013, "Accurate Intelligible Models with Pairwise Interactions". The log-odds
are a sum of table lookups: one table per feature and one per selected feature pair. The tables are trained by
cyclic gradient boosting of shallow trees, each of which splits only on the bins of one table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    rounds: int = 120
    learning_rate: float = 0.1
    leaves: int = 3
    bins: int = 256
    pairs: int = 6
    pair_rounds: int = 40
    pair_bins: int = 32
    # L2 regularization: added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
    shrinkage: float = 1.0


@dataclass(frozen=True)
class ScoreTable:
    """Log-odds contributions for each bin of a feature or each cell of a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    values: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.values.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    tables: Sequence[ScoreTable] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of a feature matrix."""
        log_odds = np.full(len(samples), self.intercept)
        for table in self.tables:
            log_odds += table.values.take(table.cells(samples))
        return logistic(log_odds)


def logistic(log_odds):
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    num_positives = int(labels.sum())
    intercept = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept)

    state = _TrainingState(samples, labels, np.full(len(labels), intercept), config)
    features = range(samples.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(column, max_bins) for column in samples.T]
        for max_bins in (config.bins, config.pair_bins)
    )
    main_effects = [
        _init_score_table((feature,), main_edges)
        for feature in features
        if len(main_edges[feature])
    ]
    state.boost(main_effects, config.rounds)
    splittable_features = [feature for feature in features if len(pair_edges[feature])]
    candidates = [
        _init_score_table(pair, pair_edges)
        for pair in combinations(splittable_features, 2)
    ]
    interactions = sorted(candidates, key=state.interaction_strength, reverse=True)[
        : config.pairs
    ]
    state.boost(interactions, config.pair_rounds)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values: most at quantiles, the rest in the widest gaps."""
    distinct = np.unique(values)
    widest_gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 8]
    quantiles = np.quantile(
        values,
        np.linspace(0, 1, max_bins - len(widest_gap_indices) + 1)[1:-1],
        method="lower",
    )
    lower_indices = np.union1d(widest_gap_indices, np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_score_table(
    features: tuple[int, ...], edges: Sequence[np.ndarray]
) -> ScoreTable:
    table_edges = tuple(edges[feature] for feature in features)
    return ScoreTable(
        features,
        table_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in table_edges]),
    )


@dataclass
class _TrainingState:
    """Training samples and their current log-odds. Trees are fitted to per-cell sums of residuals and Hessians."""

    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    boosting: BoostingConfig

    def boost(self, tables: Sequence[ScoreTable], rounds: int) -> None:
        tables_with_cells = [(table, table.cells(self.rows)) for table in tables]
        for _ in range(rounds):
            for table, cells in tables_with_cells:
                sums = self._sums(table, cells)
                leaf_values = (
                    self._line_tree(sums)
                    if len(table.features) == 1
                    else self._quadrant_tree(sums)[1]
                )
                step = self.boosting.learning_rate * leaf_values
                table.values[...] += step
                self.log_odds += step.take(cells)

    def interaction_strength(self, table: ScoreTable) -> float:
        return self._quadrant_tree(self._sums(table, table.cells(self.rows)))[0]

    def _sums(self, table: ScoreTable, cells: np.ndarray) -> np.ndarray:
        probabilities = logistic(self.log_odds)
        gradient_stats = (
            self.labels - probabilities,
            probabilities * (1 - probabilities),
        )
        return np.stack(
            [
                np.bincount(cells, stat, table.values.size).reshape(table.values.shape)
                for stat in gradient_stats
            ]
        )

    def _leaf(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] / (sums[1] + self.boosting.shrinkage)

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] * self._leaf(sums)

    def _line_tree(self, sums: np.ndarray) -> np.ndarray:
        """Greedily split one feature's bins into contiguous ranges by gain and return each bin's leaf value."""
        prefix_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
        splits = [0, sums.shape[1]]
        for _ in range(self.boosting.leaves - 1):
            gains = np.zeros(sums.shape[1])
            for start, end in pairwise(splits):
                total = prefix_sums[:, [end]] - prefix_sums[:, [start]]
                left = prefix_sums[:, start:end] - prefix_sums[:, [start]]
                gains[start:end] = (
                    self._gain(left) + self._gain(total - left) - self._gain(total)
                )
            splits = sorted({*splits, int(gains.argmax())})
        return np.repeat(self._leaf(np.diff(prefix_sums[:, splits])), np.diff(splits))

    def _quadrant_tree(self, sums: np.ndarray) -> tuple[float, np.ndarray]:
        """Fit the best tree with one split on each of two features and return its gain and per-cell leaf values."""
        top_left = sums.cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        quadrants = np.stack(
            [top_left, top - top_left, left - top_left, total - top - left + top_left],
            axis=1,
        )
        gains = self._gain(quadrants).sum(axis=0)
        split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
        row_indices, col_indices = np.indices(gains.shape)
        return (
            float(gains.max()),
            self._leaf(quadrants[:, :, split_row, split_col])[
                2 * (row_indices > split_row) + (col_indices > split_col)
            ],
        )
