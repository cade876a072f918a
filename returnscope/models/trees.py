"""NumPy tree routines that ``ensembles`` tasks run on a block of rows or on aggregated sums."""

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from returnscope.models.families import ForestSettings, TreeSettings

# Sentinels for nodes that a level does not split: either a leaf or deferred to a later step.
LEAF = -1
WAIT = -2

# A batch of rows as arrays: ``codes`` from ``Bins.encode``, ``labels`` and ``folds``. Order lines
# that match on all three collapse into one row, with their count in ``lines``. If any fit samples
# rows, ``lots`` holds one sampling value per order line. If each row belongs to a single tree of a
# round, ``roots`` holds that tree's index.
Block = dict[str, np.ndarray]

# Residuals are quantized to multiples of 1 / _SCALE, so their sums are exact and independent of
# partitioning. Adding 2**_COUNT_BIT to each packs the count into the same sum; with at most
# BLOCK_LINES lines, each sampled up to 6 times, both fit into 63 bits.
BLOCK_ROWS = 2**16
BLOCK_LINES = 2**18
_SCALE = 2.0**20
_COUNT_BIT = 42
# Maximum histogram cells (nodes x bins) per step. Remaining nodes are deferred to a later step.
_MAX_CELLS = 2**20
# Sentinel bit above the tree index, so that paths of different lengths cannot collide.
_FIRST_ROOT = 2**8
# Features share a joint histogram as long as it has this many rows per cell and fits in CPU cache.
_ROWS_PER_JOINT_CELL = 2
_MAX_JOINT_CELLS = 2**16
# Up to this many nodes, evaluating every split on all rows is faster than a per-row split lookup.
_FEW_NODES = 16


class Bins:
    """Global bin index covering one-hot indicators, numeric ranges and a final totals bin.

    A split is identified by a bin. Rows go left if they have that indicator, or fall in that
    range or a lower range of the same feature. All other rows go right.
    """

    def __init__(self, categories: Sequence[int], edges: Sequence[Sequence[float]]):
        self.categories = list(categories)
        self.edges = list(edges)
        self.features = len(categories) + len(edges)
        numeric_sizes = [len(bounds) + 1 for bounds in edges]
        # Per matrix column: the bin count and the index of the first bin.
        self.sizes = np.array([1] * sum(categories) + numeric_sizes)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.count = int(self.sizes.sum()) + 1
        # Per feature: the code count and the bin range. A missing category has a code but no bin.
        self.spans = [size + 1 for size in categories] + numeric_sizes
        bounds = np.cumsum([0, *categories, *numeric_sizes])
        self._bounds = list(pairwise(bounds.tolist()))
        self.code_type = np.min_scalar_type(max(self.spans) - 1)
        # Per split: the matrix column and feature it tests, and the range of codes that go left.
        # ``WAIT`` and ``LEAF`` index the last two entries, whose code ranges are empty.
        self.column = np.repeat(np.arange(len(self.sizes)), self.sizes)
        feature = np.repeat(np.arange(self.features), np.diff(bounds))
        code = np.arange(len(feature)) - bounds[feature]
        self.feature = np.append(feature, [0, 0])
        self.lowest = np.append(code * (feature < len(categories)), [1, 1]).astype(
            self.code_type
        )
        self.highest = np.append(code, [0, 0]).astype(self.code_type)
        self._bundles = [
            self._bundled(2**bits) for bits in range(_MAX_JOINT_CELLS.bit_length())
        ]

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Encode points as zero-based category or range codes, with one row per feature."""
        codes = np.empty(points.shape[::-1], self.code_type)
        first_numeric = len(self.categories)
        for out, slots, (start, end) in zip(
            codes[:first_numeric], points.T, self._bounds
        ):
            out[:] = np.where(slots < 0, end, slots) - start
        for out, values, edges in zip(
            codes[first_numeric:], points.T[first_numeric:], self.edges
        ):
            out[:] = np.searchsorted(edges, values)
        return codes

    def histograms(
        self,
        grower: "Grower",
        n_nodes: int,
        row_stats: Sequence[np.ndarray],
        only_totals: bool,
    ) -> np.ndarray:
        """Sum each array in ``row_stats`` by node and bin, for the first ``n_nodes`` nodes.

        Row aggregation dominates training time, so rows are aggregated once per feature bundle
        into a joint histogram, which is then marginalized to get each feature's sums.
        """
        sums = np.zeros((len(row_stats), n_nodes, self.count), np.int64)
        node = (
            grower.nodes
            if n_nodes == grower.open
            else np.minimum(grower.nodes, n_nodes)
        )
        cell_budget = min(len(node) // _ROWS_PER_JOINT_CELL, _MAX_JOINT_CELLS) // (
            n_nodes + 1
        )
        for bundle in (
            [[]] if only_totals else self._bundles[(cell_budget // 2).bit_length()]
        ):
            size = math.prod(self.spans[feature] for feature in bundle)
            cell = node
            if bundle:
                code = grower.codes[bundle[0]].astype(
                    np.min_scalar_type((n_nodes + 1) * size)
                )
                for feature in bundle[1:]:
                    code *= self.spans[feature]
                    code += grower.codes[feature]
                cell = np.multiply(node, size, dtype=code.dtype)
                cell += code if grower.rows is None else _take_flat(code, grower.rows)
            joint = np.zeros((len(row_stats), (n_nodes + 1) * size), np.int64)
            for histogram, stat in zip(joint, row_stats, strict=True):
                np.add.at(histogram, cell, stat)
            joint = joint[:, :-size].reshape(len(row_stats), n_nodes, size)
            for feature in bundle:
                (start, end), histogram = self._bounds[feature], joint
                if feature != bundle[-1]:
                    joint = joint.reshape(
                        len(row_stats), n_nodes, self.spans[feature], -1
                    )
                    histogram = joint.sum(axis=3)
                    joint = joint.sum(axis=2)
                sums[:, :, start:end] = histogram[:, :, : end - start]
        sums[:, :, -1] = joint.sum(axis=2)
        return sums

    def _bundled(self, max_cells: int) -> list[list[int]]:
        """Bundle features up to ``max_cells`` code combinations. Larger features stay separate."""
        bundles = []
        for feature in sorted(
            range(self.features), key=lambda feature: -self.spans[feature]
        ):
            for bundle in bundles:
                if (
                    math.prod(self.spans[member] for member in [feature, *bundle])
                    <= max_cells
                ):
                    bundle.insert(0, feature)
                    break
            else:
                bundles.append([feature])
        return bundles


class Level(NamedTuple):
    """The split (or ``LEAF`` or ``WAIT``) and the leaf value of each open node."""

    splits: np.ndarray
    values: np.ndarray

    @property
    def children(self) -> np.ndarray:
        """The number of open nodes that each node contributes to the next level."""
        return 2 * (self.splits >= 0) + (self.splits == WAIT)


class Frontier(NamedTuple):
    """Training progress: the current round, the step within it, and each open node's depth.

    A node's path encodes its tree index within the round, followed by one bit per branch taken.
    """

    settings: TreeSettings
    number: int
    step: int
    depths: np.ndarray
    paths: np.ndarray

    @classmethod
    def at_round(cls, settings: TreeSettings, number: int = 0) -> Self:
        """Return the frontier of a round's root nodes, which is empty once training is complete."""
        roots = _FIRST_ROOT + np.arange(settings.trees_in(number), dtype=np.uint64)
        return cls(settings, number, 0, np.zeros(len(roots), int), roots)

    @property
    def is_last_split(self) -> bool:
        """Whether some open nodes can still be split, but none of their children can."""
        return self.depths.min() + 1 == self.settings.max_depth

    def after(self, level: Level) -> Self:
        """Return the frontier after ``level``, or the next round's roots if no node stays open."""
        is_split = level.splits >= 0
        child_counts = level.children
        depths = np.repeat(self.depths + is_split, child_counts)
        if not len(depths):
            return self.at_round(self.settings, self.number + 1)
        paths = np.repeat(self.paths << is_split, child_counts)
        paths[np.cumsum(child_counts)[is_split] - 1] += 1
        return self._replace(step=self.step + 1, depths=depths, paths=paths)


class Step:
    """Candidate splits for the next level, flattened over nodes, columns and bins.

    With ``with_leaves``, the sums for a round's last splits also determine their child leaves.
    """

    def __init__(self, frontier: Frontier, bins: Bins, with_leaves: bool = False):
        self.frontier, self.bins = frontier, bins
        settings, round_number, _, depths, paths = frontier
        self.nodes = min(len(depths), max(1, _MAX_CELLS // bins.count))
        self._parents = np.flatnonzero(depths[: self.nodes] < settings.max_depth)
        columns = settings.columns(paths[self._parents], len(bins.sizes), round_number)
        sizes = bins.sizes[columns].ravel()
        self._columns_per_node = columns.shape[1]
        # Start offset of each (node, column) pair in the candidate list, plus the end offset.
        self._starts = np.concatenate([[0], sizes.cumsum()])
        offsets = self._parents[:, None] * bins.count
        is_shared = len(columns) == 1
        first_cells = bins.firsts[columns] + (0 if is_shared else offsets)
        self._cells = (first_cells.ravel() - self._starts[:-1]).repeat(sizes)
        self._cells += np.arange(len(self._cells))
        if is_shared:
            starts = (
                np.arange(len(offsets) + 1)[:, None] * len(self._cells)
                + self._starts[:-1]
            )
            self._starts = starts.ravel()[: len(offsets) * len(sizes) + 1]
            self._cells = (offsets + self._cells).ravel()
        self._ends_round = (
            with_leaves and self.nodes == len(depths) and frontier.is_last_split
        )

    def sums(self, grower: "Grower") -> np.ndarray:
        """Compute a block's partial sums of residuals (first row) and counts (second row).

        The columns hold each candidate split's bin, then node totals, then node Hessians.
        When boosted leaf values are needed, a third row holds the Hessian sum of each bin.
        """
        n_nodes = self.nodes
        n_candidates = len(self._cells)
        is_boosted = len(grower.amounts) > 1
        row_stats = (
            grower.amounts
            if self._ends_round or not n_candidates
            else grower.amounts[:1]
        )
        by_bin = self.bins.histograms(
            grower, n_nodes, row_stats, only_totals=not n_candidates
        )
        sums = np.zeros((1 + len(row_stats), n_candidates + 2 * n_nodes), np.int64)
        for out, histogram in zip(sums[::2], by_bin, strict=True):
            histogram.take(self._cells, out=out[:n_candidates], mode="clip")
            out[n_candidates:-n_nodes] = histogram[:, -1]
        residuals, counts = sums[:2, :-n_nodes]
        np.right_shift(residuals + 2 ** (_COUNT_BIT - 1), _COUNT_BIT, out=counts)
        residuals -= counts << _COUNT_BIT
        if len(row_stats) < len(grower.amounts):
            by_bin = self.bins.histograms(
                grower, n_nodes, grower.amounts[1:], only_totals=True
            )
        # In a forest, every row has a Hessian of 1.
        sums[0, -n_nodes:] = (
            by_bin[-1, :, -1] if is_boosted else counts[n_candidates:] * int(_SCALE)
        )
        return sums

    def decide(self, sums: np.ndarray) -> tuple[Level, np.ndarray]:
        """Return the splits that reduce squared error most, and the total gain per column."""
        settings = self.frontier.settings
        by_node = sums[:2, len(self._cells) :].astype(float)
        (totals, hessians), (sizes, _) = by_node.reshape(2, 2, -1)
        splits = np.full(len(self.frontier.depths), WAIT, np.int32)
        splits[: self.nodes] = LEAF
        column_gains = np.zeros(len(self.bins.sizes))
        nonempty, bounds, left_stats = self._inside(sums[:2])
        if len(nonempty):
            has_candidates = bounds[1:] > bounds[:-1]
            parents = self._parents[has_candidates]
            starts = bounds[:-1][has_candidates]
            n_candidates = bounds[1:][has_candidates] - starts
            left_sum, n_left = left_stats.astype(float)
            total = totals[parents].repeat(n_candidates)
            size = sizes[parents].repeat(n_candidates)
            n_right = size - n_left
            gains = (left_sum * size - total * n_left) ** 2 / np.maximum(
                size * n_left * n_right, 1
            )
            gains *= np.minimum(n_left, n_right) >= settings.min_leaf
            best_gains = np.maximum.reduceat(gains, starts)
            (best_indices,) = (gains == best_gains.repeat(n_candidates)).nonzero()
            is_split = (best_gains > 0) & (sizes[parents] >= settings.min_split)
            best_indices = best_indices[best_indices.searchsorted(starts[is_split])]
            parents, best_bins = np.divmod(
                self._cells[nonempty[best_indices]], self.bins.count
            )
            splits[parents] = best_bins
            np.add.at(
                column_gains,
                self.bins.column[best_bins],
                gains[best_indices] / _SCALE**2,
            )
        values = np.zeros(len(splits), np.float32)
        values[: self.nodes] = settings.leaf_values(totals / _SCALE, hessians / _SCALE)
        return Level(splits, values), column_gains

    def leaves_below(self, level: Level, sums: np.ndarray) -> Level | None:
        """Return the leaves below ``level``, or ``None`` if its ``sums`` do not determine any."""
        parents = np.flatnonzero(level.splits >= 0)
        if not self._ends_round or not len(parents):
            return None
        nonempty, _, left_stats = self._inside(sums)
        best = self._cells[nonempty].searchsorted(
            parents * self.bins.count + level.splits[parents]
        )
        residuals, counts, *hessians = left_stats[:, best]
        left_sums = np.stack(
            [residuals, hessians[0] if hessians else counts * int(_SCALE)]
        )
        parent_sums = sums[0, len(self._cells) :].reshape(2, -1)[:, parents]
        by_leaf = (
            np.stack([left_sums, parent_sums - left_sums], axis=2).reshape(2, -1)
            / _SCALE
        )
        values = self.frontier.settings.leaf_values(*by_leaf).astype(np.float32)
        return Level(np.full(len(values), LEAF, np.int32), values)

    def _inside(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates with non-empty bins, their per-node offsets and their left-child sums.

        A split at an empty bin either duplicates an earlier split or separates no rows.
        """
        (nonempty,) = (sums[1, : len(self._cells)] > 0).nonzero()
        starts = nonempty.searchsorted(self._starts)
        prefix_sums = np.zeros((len(sums), len(nonempty) + 1), np.int64)
        for out, by_bin in zip(prefix_sums, sums, strict=True):
            _take_flat(by_bin, nonempty).cumsum(out=out[1:])
            out[1:] -= out[starts[:-1]].repeat(starts[1:] - starts[:-1])
        return nonempty, starts[:: self._columns_per_node], prefix_sums[:, 1:]


class _TreeTraversal:
    """Route rows through the trees of a round, adding leaf values to ``margins`` in place.

    Each entry of ``rows`` (or every row once, if ``None``) is assigned to one of ``open`` nodes.
    Rows that reach a leaf move to a sentinel node after the last until compaction is worthwhile.
    """

    def __init__(
        self,
        bins: Bins,
        codes: np.ndarray,
        margins: np.ndarray,
        roots: np.ndarray | None = None,
    ):
        self.bins = bins
        self.codes = codes
        self.margins = margins
        self.roots = roots
        self.open = 0

    def enter(self, trees: int, is_sampled: np.ndarray | None = None) -> None:
        """Start each row at every root, or only in the trees it is assigned to or sampled for."""
        self.open, self.rows, self._resting, sizes = trees, None, 0, len(self.margins)
        if self.roots is not None:
            self.nodes = self.roots
            return
        if is_sampled is not None:
            rows_by_tree = [np.flatnonzero(mask) for mask in is_sampled]
            self.rows, sizes = np.concatenate(rows_by_tree), list(
                map(len, rows_by_tree)
            )
        elif trees > 1:
            self.rows = np.tile(np.arange(sizes), trees)
        self.nodes = np.arange(trees, dtype=np.min_scalar_type(trees)).repeat(sizes)

    def descend(self, level: Level) -> np.ndarray | None:
        """Descend one level. If the rows are compacted, return the indices of those retained."""
        ends = level.children.cumsum()
        self.open = int(ends[-1])
        use_scan = self.rows is None and len(ends) <= _FEW_NODES
        if use_scan and self.open == 2 * len(ends) and not self._resting:
            self.nodes = (
                self.nodes + self.nodes + (~self._try_each(level.splits)).view(np.uint8)
            )
            return None
        node = self.nodes.astype(np.intp)
        is_leaf = level.splits == LEAF
        if is_leaf.any():
            self._add_leaves(node, is_leaf, level.values)
        if not self.open:
            return None
        goes_left = (
            self._try_each(level.splits)
            if use_scan
            else self._look_up(level.splits, node)
        )
        right_child = np.full(len(ends) + 1, self.open, np.min_scalar_type(self.open))
        right_child[:-1] = np.where(is_leaf, self.open, ends - 1)
        self.nodes = _take_flat(right_child, node) - goes_left.view(np.uint8)
        if 4 * self._resting <= len(node):
            return None
        active_indices = np.flatnonzero(self.nodes < self.open)
        self.rows = (
            active_indices
            if self.rows is None
            else _take_flat(self.rows, active_indices)
        )
        self.nodes, self._resting = _take_flat(self.nodes, active_indices), 0
        return active_indices

    def _add_leaves(
        self, node: np.ndarray, is_leaf: np.ndarray, values: np.ndarray
    ) -> None:
        rows = self.rows
        values = np.concatenate([values, [0.0]])
        if self.open:
            (at_leaf,) = _take_flat(np.concatenate([is_leaf, [False]]), node).nonzero()
            rows = at_leaf if rows is None else rows[at_leaf]
            node = node[at_leaf]
            self._resting += len(at_leaf)
        if rows is None:
            self.margins += _take_flat(values, node)
        else:
            np.add.at(self.margins, rows, _take_flat(values, node))

    def _try_each(self, splits: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that go left, evaluating each split on all rows."""
        goes_left = np.zeros(len(self.nodes), bool)
        for node, split in enumerate(splits.tolist()):
            if split >= 0:
                compare = np.equal if self.bins.lowest[split] else np.less_equal
                matches = compare(
                    self.codes[self.bins.feature[split]], self.bins.highest[split]
                )
                matches &= self.nodes == node
                goes_left |= matches
        return goes_left

    def _look_up(self, splits: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that go left, reading only the code each row's split tests."""
        bins = self.bins
        n_rows = len(self.margins)
        padded = np.concatenate([splits, [LEAF]])
        indices = _take_flat(bins.feature[padded] * n_rows, node)
        indices += np.arange(n_rows) if self.rows is None else self.rows
        code = _take_flat(self.codes, indices)
        return (_take_flat(bins.lowest[padded], node) <= code) & (
            code <= _take_flat(bins.highest[padded], node)
        )


class Grower(_TreeTraversal):
    """Training state for one block in one fit.

    ``amounts`` holds each row's residual, packed with its count, and for boosting its
    Hessian. Both are zero for a row that is held out or not sampled.
    """

    def __init__(
        self,
        frontier: Frontier,
        bins: Bins,
        block: Block,
        held_out_fold: int | None,
        margins,
    ):
        block_margins = np.full(len(block["labels"]), margins, float)
        super().__init__(bins, block["codes"], block_margins, block.get("roots"))
        self.block = block
        self.held_out_fold = held_out_fold
        self._start_round(frontier)

    def follow(self, level: Level, frontier: Frontier) -> None:
        """Apply ``level`` and advance to the resulting ``frontier``."""
        active_indices = self.descend(level)
        if active_indices is not None:
            self.amounts = [_take_flat(stat, active_indices) for stat in self.amounts]
        elif frontier.step == 0 and len(frontier.depths):
            self._start_round(frontier)

    def _start_round(self, frontier: Frontier) -> None:
        settings, block = frontier.settings, self.block
        sample_counts = self._draws(settings, frontier.number)
        if self.held_out_fold is not None:
            sample_counts = sample_counts * (block["folds"] != self.held_out_fold)
        targets = settings.targets(block["labels"], self.margins)
        required_targets = targets if settings.learns_from_margins else targets[:1]
        self.amounts = [
            np.rint(target * _SCALE).astype(np.int64) for target in required_targets
        ]
        self.amounts[0] += 2**_COUNT_BIT
        if len(sample_counts) == 1:
            self.enter(len(frontier.depths))
            weights = sample_counts[0].astype(np.int64, copy=False)
        else:
            self.enter(len(sample_counts), is_sampled := sample_counts > 0)
            self.amounts = [_take_flat(stat, self.rows) for stat in self.amounts]
            weights = _take_flat(sample_counts, np.flatnonzero(is_sampled))
        for stat in self.amounts:
            stat *= weights

    def _draws(self, settings: TreeSettings, number: int) -> np.ndarray:
        """Return how many times each row's order lines are sampled for each tree of a round."""
        line_counts = self.block["lines"]
        if not settings.draws_rows:
            return np.tile(
                line_counts, (settings.trees_in(number) if self.roots is None else 1, 1)
            )
        by_line = settings.draws(self.block["lots"], number)
        if by_line.shape[1] == len(line_counts):
            return by_line
        return np.add.reduceat(
            by_line, np.cumsum(line_counts) - line_counts, axis=1, dtype=np.int64
        )


def add_leaves(
    margins: np.ndarray,
    levels: Iterable[Level],
    bins: Bins,
    codes: np.ndarray,
    roots: np.ndarray | None = None,
) -> np.ndarray:
    """Add each row's leaf values to ``margins`` in place. ``levels`` must cover complete rounds."""
    traversal = _TreeTraversal(bins, codes, margins, roots)
    for level in levels:
        if not traversal.open:
            traversal.enter(len(level.splits))
        traversal.descend(level)
    return margins


def pruned_margins(
    levels: Iterable[Level],
    parts: Sequence[ForestSettings],
    bins: Bins,
    codes: np.ndarray,
    first_round: int = 0,
) -> np.ndarray:
    """Compute margins per sub-forest in ``parts`` from complete rounds of the enclosing forest."""
    full_forest = ForestSettings.enclosing(parts)
    n_rows = codes.shape[1]
    frontier = Frontier.at_round(full_forest, first_round)
    margins = np.zeros((len(parts), n_rows))
    traversal = _TreeTraversal(bins, codes, np.zeros(n_rows))
    for level in levels:
        if frontier.step == 0:
            traversal.enter(len(level.splits))
            # Each row's node value at each depth. Finished rows write to an extra, final layer.
            by_depth = np.full(
                (full_forest.max_depth + 2, traversal.open, n_rows), np.nan, np.float32
            )
            indices = np.arange(by_depth[0].size)
        node = traversal.nodes.astype(np.intp)
        offsets = (
            np.append(frontier.depths, full_forest.max_depth + 1) * by_depth[0].size
        )
        by_depth.ravel()[_take_flat(offsets, node) + indices] = _take_flat(
            level.values, node
        )
        if (active_indices := traversal.descend(level)) is not None:
            indices = _take_flat(indices, active_indices)
        round_number = frontier.number
        frontier = frontier.after(level)
        if frontier.step == 0:
            for parent_values, child_values in pairwise(by_depth[:-1]):
                np.copyto(child_values, parent_values, where=np.isnan(child_values))
            for out, part in zip(margins, parts, strict=True):
                out += by_depth[part.max_depth, : part.trees_in(round_number)].sum(
                    axis=0, dtype=float
                )
    return margins


def _take_flat(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take ``indices`` from the flattened array. Clipping is faster than bounds checking."""
    return array.take(indices, mode="clip")
