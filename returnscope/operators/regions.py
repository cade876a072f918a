"""A k-d tree over feature space, used to partition and prune the nearest-neighbour join.

The first ``slots`` coordinates of a point are category indices (-1 for no category) and the
rest are numeric. Distances equal the Euclidean distances between the one-hot encoded rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

# Distances are compared after rounding, so the search radius needs a small tolerance.
DISTANCE_DECIMALS = 9
_DISTANCE_TOLERANCE = 2e-9
_BLOCK_POINTS = 128


def distance_to_box(points: np.ndarray, low: np.ndarray, high: np.ndarray, slots: int):
    """Return the minimum distance from ``points`` to a box, or to a point if ``low == high``."""
    squared = 0.0
    for axis in range(points.shape[-1]):
        coord = points[..., axis]
        lower = low[..., axis]
        upper = high[..., axis]
        gap = np.maximum(np.maximum(lower - coord, coord - upper), 0)
        # Distinct categories differ in two one-hot indicators, or in one if either is missing.
        squared += (
            (gap > 0) * (1.0 * (coord >= 0) + (lower >= 0))
            if axis < slots
            else gap * gap
        )
    return np.sqrt(squared)


@dataclass
class Region:
    """A tree node and its bounding box: a numbered leaf, or two children split on one axis."""

    low: np.ndarray
    high: np.ndarray
    slots: int
    number: int = -1
    axis: int = -1
    threshold: float = 0.0
    halves: tuple["Region", ...] = ()

    def assign(self, points: np.ndarray, nearest: bool = False) -> np.ndarray:
        """Return each point's leaf id. With ``nearest``, follow the closer child at each split."""
        if not self.halves:
            return np.full(len(points), self.number, np.int32)
        left, right = self.halves
        if nearest:
            is_left = left.distance(points) <= right.distance(points)
        else:
            is_left = points[:, self.axis] <= self.threshold
        leaf_ids = np.empty(len(points), np.int32)
        for child, mask in ((left, is_left), (right, ~is_left)):
            if mask.any():
                leaf_ids[mask] = child.assign(points[mask], nearest)
        return leaf_ids

    def distance(self, points: np.ndarray) -> np.ndarray:
        """Return the minimum distance from each point to this region's bounding box."""
        return distance_to_box(points, self.low, self.high, self.slots)

    def within(
        self, points: np.ndarray, radii: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each leaf in range, with the ``rows`` whose search radius reaches it."""
        rows = rows[self.distance(points[rows]) <= radii[rows] + _DISTANCE_TOLERANCE]
        if len(rows) and not self.halves:
            yield self.number, rows
        elif len(rows):
            for child in self.halves:
                yield from child.within(points, radii, rows)

    def resize(self, boxes: dict[int, tuple[list[float], list[float]]]) -> None:
        """Set each leaf's bounds from ``boxes`` and recompute the bounds of its ancestors."""
        for child in self.halves:
            child.resize(boxes)
        corners = [(child.low, child.high) for child in self.halves] or [
            boxes[self.number]
        ]
        self.low, self.high = np.min(corners, axis=(0, 1)), np.max(corners, axis=(0, 1))


def build_region_tree(
    points: np.ndarray, slots: int, max_size: int, min_size: int
) -> Region:
    """Build a tree, splitting nodes above ``max_size`` if both children get ``min_size`` points."""
    leaf_ids = count()

    def build_node(node_points: np.ndarray) -> Region:
        region = Region(node_points.min(axis=0), node_points.max(axis=0), slots)
        variances = node_points.var(axis=0)
        # Categories are far apart, so split on categorical axes before numeric ones.
        variances[:slots] = np.where(variances[:slots] > 0, np.inf, 0)
        for axis in (
            np.argsort(-variances, kind="stable") if len(node_points) > max_size else ()
        ):
            values = np.sort(node_points[:, axis])
            splits = np.flatnonzero(values[:-1] < values[1:]) + 1
            splits = splits[(splits >= min_size) & (splits <= len(values) - min_size)]
            if len(splits):
                region.axis = axis
                region.threshold = values[
                    splits[np.abs(splits - len(values) / 2).argmin()] - 1
                ]
                is_left = node_points[:, axis] <= region.threshold
                region.halves = (
                    build_node(node_points[is_left]),
                    build_node(node_points[~is_left]),
                )
                return region
        region.number = next(leaf_ids)
        return region

    return build_node(points)


def find_nearest_rows(
    history: np.ndarray,
    points: np.ndarray,
    radii: np.ndarray,
    slots: int,
    neighbours: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the nearest ``history`` rows for each point.

    Ties go to the lower index. Rows outside a point's radius may be omitted, and missing
    neighbours have infinite distance.
    """
    indices = np.zeros((len(points), neighbours), np.int64)
    distances = np.full(indices.shape, np.inf)
    if not len(history):
        return indices, distances
    root = build_region_tree(history, slots, _BLOCK_POINTS, neighbours)
    leaves = root.assign(history)
    query_leaves = root.assign(points, nearest=True)
    blocks = np.split(
        np.argsort(leaves, kind="stable"), np.cumsum(np.bincount(leaves))[:-1]
    )
    query_blocks = np.split(
        np.argsort(query_leaves, kind="stable"),
        np.cumsum(np.bincount(query_leaves))[:-1],
    )
    radii = radii.copy()

    def update_neighbours(rows: np.ndarray, block: np.ndarray) -> None:
        block_distances = distance_to_box(
            points[rows, None], history[block], history[block], slots
        )
        candidates = np.hstack(
            [indices[rows], np.broadcast_to(block, block_distances.shape)]
        )
        candidate_distances = np.hstack([distances[rows], block_distances])
        top_k = np.lexsort((candidates, candidate_distances.round(DISTANCE_DECIMALS)))[
            :, :neighbours
        ]
        indices[rows] = np.take_along_axis(candidates, top_k, axis=1)
        distances[rows] = np.take_along_axis(candidate_distances, top_k, axis=1)
        radii[rows] = np.minimum(radii[rows], distances[rows, -1])

    for leaf, rows in enumerate(query_blocks):
        if len(rows):
            update_neighbours(rows, blocks[leaf])
    for leaf, rows in root.within(points, radii, np.arange(len(points))):
        cross_leaf_rows = rows[query_leaves[rows] != leaf]
        if len(cross_leaf_rows):
            update_neighbours(cross_leaf_rows, blocks[leaf])
    return indices, distances
