"""Hyperparameters and training logic specific to gradient boosting and random forests.

Both families grow trees in rounds, and a row's margin is an initial value plus one leaf value per
tree. Each family defines its row and feature sampling, its training targets, and how margins map
to probabilities. Rows are sampled by the hash of their id, so sampling is independent of
partitioning. Forest nodes sample features based on their path from the root, so a forest with
fewer or shallower trees can be recovered exactly by pruning a larger one.
"""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np

_FOREST_TREES_PER_ROUND = 8
_COLUMNS_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2, "all": float}
# Poisson(1) inverse CDF at 4,096 quantiles, approximating bootstrap counts on a large table.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(7)]),
    (np.arange(2**12) + 0.5) / 2**12,
)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting with log loss. Each round fits one tree to the current residuals.

    ``subsample`` and ``feature_share`` are the fractions of rows and features sampled per round. A
    node is split only if it has at least ``min_split`` rows and at least ``min_leaf`` per child.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf: int = 1
    min_split: int = 2
    subsample: float = 1.0
    feature_share: float = 1.0
    leaf_penalty: float = 1.0
    bins: int = 64
    seed: int = 42

    learns_from_margins: ClassVar[bool] = True

    def __post_init__(self):
        counts = (
            self.rounds,
            self.max_depth,
            self.min_leaf,
            self.bins - 1,
            self.leaf_penalty,
        )
        fractions = (self.learning_rate, self.subsample, self.feature_share)
        if min(*counts, *fractions) <= 0 or max(fractions) > 1:
            raise ValueError(
                f"Counts must be positive and shares from 0 to 1 in {self}"
            )

    @property
    def draws_rows(self) -> bool:
        """Whether ``draws`` samples by row hash. If not, every tree uses each row exactly once."""
        return self.subsample < 1

    def trees_in(self, number: int) -> int:
        """Return the tree count for round ``number``, or 0 after the last round."""
        return int(number < self.rounds)

    def first_margin(self, num_negative: int, num_positive: int) -> float:
        """Return the prior log-odds of a return, adding 0.5 to each class to keep it finite."""
        return math.log((num_positive + 0.5) / (num_negative + 0.5))

    def draws(self, row_hashes: np.ndarray, number: int) -> np.ndarray:
        """Return each row's sample count for each tree in round ``number``."""
        return (
            _per_tree_hashes(row_hashes, [self.seed, number], 1)
            < self.subsample * 2**32
        )

    def columns(self, node_paths: np.ndarray, width: int, number: int) -> np.ndarray:
        """Return sorted candidate feature indexes per node. Boosting uses one row for all nodes."""
        feature_indexes = np.arange(width)
        if self.feature_share < 1:
            shuffled = np.random.default_rng([self.seed, number]).permutation(width)
            feature_indexes = np.sort(shuffled[: math.ceil(self.feature_share * width)])
        return feature_indexes[None]

    def targets(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's residual (negative gradient) and Hessian."""
        probs = self.probabilities(margins)
        return labels - probs, probs * (1 - probs)

    def leaf_values(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Compute leaf values as an L2-regularised Newton step scaled by the learning rate."""
        return self.learning_rate * residuals / (hessians + self.leaf_penalty)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Apply the sigmoid function, using its tanh form to avoid overflow."""
        return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BatchedBoosting(BoostingSettings):
    """Boosting for a batch of ``models``. Each round grows one tree per model on its own rows."""

    models: int = 1

    def trees_in(self, number: int) -> int:
        return self.models * (number < self.rounds)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest: an average of classification trees with feature subsampling at each split.

    With ``bootstrap``, each tree is trained on its own bootstrap sample. The interface matches
    ``BoostingSettings``. For 0/1 labels, minimising squared error also minimises Gini impurity.
    """

    trees: int = 100
    features_per_split: str = "sqrt"
    max_depth: int = 7
    min_leaf: int = 1
    min_split: int = 2
    bootstrap: bool = True
    bins: int = 32
    seed: int = 42

    learns_from_margins: ClassVar[bool] = False

    def __post_init__(self):
        if min(self.trees, self.max_depth, self.min_leaf, self.bins - 1) <= 0:
            raise ValueError(f"Counts must be positive in {self}")
        if self.features_per_split not in _COLUMNS_PER_SPLIT:
            raise ValueError(
                f"features_per_split must be one of {', '.join(_COLUMNS_PER_SPLIT)}"
            )

    @classmethod
    def enclosing(cls, subforests: Sequence[Self]) -> Self:
        """Return the smallest forest containing all ``subforests``, which must share a ``lineage``."""
        num_trees = max(sub.trees for sub in subforests)
        depth = max(sub.max_depth for sub in subforests)
        return replace(subforests[0], trees=num_trees, max_depth=depth)

    def lineage(self, width: int) -> Hashable:
        """Return a grouping key shared by forests that differ only in tree count and depth."""
        return replace(
            self, trees=1, max_depth=1, features_per_split="all"
        ), self._drawn(width)

    @property
    def draws_rows(self) -> bool:
        return self.bootstrap

    def trees_in(self, number: int) -> int:
        return max(
            0,
            min(_FOREST_TREES_PER_ROUND, self.trees - number * _FOREST_TREES_PER_ROUND),
        )

    def first_margin(self, num_negative: int, num_positive: int) -> float:
        return 0.0

    def draws(self, row_hashes: np.ndarray, number: int) -> np.ndarray:
        if not self.bootstrap:
            return np.ones((self.trees_in(number), len(row_hashes)), bool)
        return _POISSON[
            _per_tree_hashes(row_hashes, [self.seed, number], self.trees_in(number))
            >> 20
        ]

    def columns(self, node_paths: np.ndarray, width: int, number: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, number, width])
        path_factor, mix_factor, *feature_factors = (
            rng.integers(2**64, size=width + 2, dtype=np.uint64) | 1
        )
        mixed = node_paths * path_factor
        node_hashes = ((mixed ^ (mixed >> 32)) * mix_factor >> 32).astype(np.uint32)
        # Pack a random sort key above the feature index, so sorting shuffles the features.
        index_mask = np.uint32(2 ** width.bit_length() - 1)
        sort_keys = (
            np.outer(node_hashes, np.array(feature_factors).astype(np.uint32))
            & ~index_mask
        )
        sort_keys |= np.arange(width, dtype=np.uint32)
        return np.sort(np.sort(sort_keys)[:, : self._drawn(width)] & index_mask)

    def targets(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return labels - 0.5, np.ones(len(labels))

    def leaf_values(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return residuals / np.maximum(hessians, 1)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return (0.5 + margins / self.trees).clip(0, 1)

    def _drawn(self, width: int) -> int:
        return max(1, math.ceil(_COLUMNS_PER_SPLIT[self.features_per_split](width)))


TreeSettings = BoostingSettings | ForestSettings


def _per_tree_hashes(
    row_hashes: np.ndarray, seed: list[int], num_trees: int
) -> np.ndarray:
    """Derive a uniformly distributed 32-bit hash for each (tree, row) pair."""
    factors = np.random.default_rng(seed).integers(
        2**32, size=(num_trees, 1), dtype=np.uint32
    )
    return row_hashes * (factors | 1)
