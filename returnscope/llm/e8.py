"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

E8 is the densest lattice in eight dimensions, so its cells are nearly spherical and separate
nearby points less often than cubes of the same volume. Each hash table randomly projects a unit
vector onto several eight-dimensional blocks and quantises each to its nearest lattice point.
"""

import math
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to the cells that share a face with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# The lattice unit, as a multiple of the maximum distance between two matching vectors.
_CELL_SCALE = 9.5
# Larger cells would barely separate unrelated vectors.
_MAX_UNIT = 4.0
# Maximum expected number of unrelated vectors that share a vector's cell in one table.
_RANDOM_COLLISIONS_PER_CELL = 0.1
_TRIALS = 4_000
_VECTOR_BATCH_SIZE = 32


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis. E8 is the union of D8 and D8 + 1/2."""
    integer = _nearest_d8_point(points)
    half_integer = _nearest_d8_point(points - 0.5) + 0.5
    errors = [
        ((points - x) ** 2).sum(axis=-1, keepdims=True) for x in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.copysign(1, error)


@dataclass(frozen=True)
class LatticeHasher:
    """Multi-probe LSH with ``tables`` hash tables, each keyed on ``blocks`` lattice points.

    Each vector also probes ``probes`` neighbouring cells per table.
    """

    unit: float
    tables: int
    blocks: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        probes: int = 2,
        seed: int = 0,
    ) -> Self:
        """Choose enough blocks to separate unrelated vectors and enough tables to reach ``recall``.

        Random projections are Gaussian in any dimension, so the collision probability of two
        vectors depends only on their distance. It is estimated by Monte Carlo simulation.
        """
        max_distance = math.sqrt(2 - 2 * min_cosine)
        hasher = cls(min(_CELL_SCALE * max_distance, _MAX_UNIT), 1, 1, probes, seed)
        p_random = replace(hasher, probes=0)._meeting_rate(math.sqrt(2))
        blocks = math.ceil(
            math.log(_RANDOM_COLLISIONS_PER_CELL / max(num_vectors, 1), p_random)
        )
        hasher = replace(hasher, blocks=blocks)
        tables = math.ceil(math.log(1 - recall, 1 - hasher._meeting_rate(max_distance)))
        return replace(hasher, tables=tables)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the keys of each unit vector's own cell and probed cells in every table."""
        dimension = vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimension])
        shape = (self.tables, self.blocks, 8)
        projection = rng.normal(scale=1 / self.unit, size=(dimension, math.prod(shape)))
        # Shift away from the origin, whose key would be 0 in every table.
        shift = rng.uniform(1000, 1002, shape)
        multipliers = rng.integers(-(2**63), 2**63, shape)
        batches = np.split(
            vectors, range(_VECTOR_BATCH_SIZE, len(vectors), _VECTOR_BATCH_SIZE)
        )
        projected = (
            (batch @ projection).reshape(-1, *shape) + shift for batch in batches
        )
        return np.concatenate([self._keys(points, multipliers) for points in projected])

    def _keys(self, points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Compute the keys of each point's cell and its probed neighbours.

        Keys are linear in the lattice point, so each neighbour's key takes a single addition.
        """
        centres = nearest_point(points)
        keys = [((2 * centres).astype(np.int64) * multipliers).sum(axis=(2, 3))]
        key_deltas = (multipliers @ (2 * ROOTS.T).astype(np.int64)).reshape(
            len(multipliers), -1
        )
        probe_scores = ((points - centres).reshape(-1, 8) @ ROOTS.T).reshape(
            *points.shape[:2], -1
        )
        for _ in range(self.probes):
            nearest_face = probe_scores.argmax(axis=2)
            keys.append(keys[0] + key_deltas[np.arange(len(key_deltas)), nearest_face])
            np.put_along_axis(probe_scores, nearest_face[..., None], -np.inf, axis=2)
        return np.stack(keys, axis=2)

    def _meeting_rate(self, distance: float) -> float:
        """Estimate the per-table collision probability of two vectors ``distance`` apart.

        Vectors collide if they share a cell or either probes the other's cell. The estimate is
        smoothed so that it is never 0 or 1.
        """
        rng = np.random.default_rng(self.seed)
        points = rng.uniform(0, 2, (_TRIALS, 1, self.blocks, 8))
        perturbed = points + rng.normal(scale=distance / self.unit, size=points.shape)
        multipliers = rng.integers(-(2**63), 2**63, points.shape[1:])
        keys_a = self._keys(points, multipliers)
        keys_b = self._keys(perturbed, multipliers)
        collisions = ((keys_a == keys_b[..., :1]) | (keys_b == keys_a[..., :1])).any(
            axis=2
        )
        return (collisions.sum() + 0.5) / (_TRIALS + 1)
