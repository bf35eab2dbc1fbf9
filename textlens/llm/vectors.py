"""Vector utilities shared by the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, isnotnull


def is_normalizable(vector: Column) -> Column:
    """Return false for a vector that is null, empty or zero, or has a null or non-finite component."""
    all_finite = forall(
        vector, lambda value: isnotnull(value) & (F.abs(value) < float("inf"))
    )
    return isnotnull(vector) & all_finite & exists(vector, lambda value: value != 0)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Stack one or more equal-length vectors into a float64 matrix, one vector per row."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def norms_and_unit_vectors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's L2 norm and unit vector. Rows are scaled first so squaring can't overflow or underflow."""
    scale = np.abs(rows).max(axis=1, keepdims=True)
    norm = np.linalg.norm(rows / scale, axis=1, keepdims=True)
    return (scale * norm).ravel(), rows / scale / norm


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return norms_and_unit_vectors(matrix(vectors))[1]
