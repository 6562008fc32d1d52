"""Helpers to validate embedding columns, convert them from Arrow lists to matrices and normalise them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spark orders NaN above infinity, so the two bounds exclude all non-finite components.
VALID_EMBEDDING_FILTER = """coalesce(
    size(array_compact(embedding)) = size(embedding)
    and array_min(embedding) > double('-inf') and array_max(embedding) < double('inf')
    and (array_min(embedding) != 0 or array_max(embedding) != 0), false)"""


def to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Convert a non-empty table's ``embedding`` column to a float64 matrix. All vectors must have the same length."""
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(np.float64)
    )


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero.

    Dividing by the largest absolute component first prevents overflow and underflow when squaring.
    """
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
