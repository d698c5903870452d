"""Feature vector helpers for `array<double>` columns in Spark and NumPy matrices inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, transform, zip_with


def vector_literals(vectors: Iterable[Iterable[float]]) -> Column:
    """Build a nested array literal from a small number of vectors, such as cluster centroids."""
    arrays = (
        f"array({', '.join(f'{float(value)!r}D' for value in vector)})"
        for vector in vectors
    )
    return expr(f"array({', '.join(arrays)})").cast("array<array<double>>")


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vector columns."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def squared_distances(vector: Column | str, centroids: Column | str) -> Column:
    """Return an array of squared distances from a vector to each centroid."""
    return transform(centroids, lambda centroid: squared_distance(vector, centroid))


def array_argmin(array_col: str) -> Column:
    """Return the zero-based index of the first minimum in an array column, or null if the array is empty."""
    return expr(f"int(array_position({array_col}, array_min({array_col})) - 1)")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between matrix rows, summing in the same order as `squared_distance`."""
    distances = np.zeros((len(left), len(right)))
    for dim in range(left.shape[1]):
        difference = np.subtract.outer(left[:, dim], right[:, dim])
        distances += np.square(difference, out=difference)
    return distances
