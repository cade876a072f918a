"""Executor-side conversion of Arrow array columns to NumPy matrices."""

import numpy as np
import pyarrow as pa


def coordinates(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    combined = (
        points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    )
    values = combined.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(points), len(values) // max(len(points), 1))
