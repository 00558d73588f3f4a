"""Read the ``embedding`` column as matrices of doubles.

Vectors shorter than the longest one in the DataFrame are zero-padded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daychain.functions.ordering import uniform_draw

# Null and zero vectors cannot be normalized, nor can those with a null, infinite or NaN component.
IS_FINITE_NONZERO = """coalesce(
    exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf')), false)"""

_ROWS_PER_BLOCK = 256


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return tuple(
        vectors.selectExpr("count(*)", "coalesce(max(size(embedding)), 1)").first()
    )


def sample_unit_vectors(
    vectors: DataFrame, count: int, dim: int, limit: int
) -> np.ndarray:
    """Sample up to ``limit`` of the ``count`` vectors by ``vec_id`` hash and L2-normalize them."""
    hashed = vectors.selectExpr(f"{uniform_draw(0, 'vec_id')} AS draw", "embedding")
    sample = (
        hashed.filter(f"draw * {count} < {limit}")
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )
    return l2_normalize(as_matrix(sample["embedding"], dim))


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return one row of ``dim`` doubles per vector, zero-padding or truncating as needed."""
    sizes = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    return matrix[:, :dim]


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow. Zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def row_blocks(rows: np.ndarray) -> list[slice]:
    """Return row slices small enough to multiply by a large matrix in one step."""
    return [slice(i, i + _ROWS_PER_BLOCK) for i in range(0, len(rows), _ROWS_PER_BLOCK)]


def sample_farthest_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct rows of unit ``vectors`` by farthest-point sampling.

    Each row is the farthest from those already selected, so a dense cluster contributes only one.
    """
    selected = []
    max_sim = np.full(len(vectors), -np.inf)
    while len(selected) < count and max_sim.min(initial=1) < 1 - 1e-9:
        selected.append(max_sim.argmin())
        max_sim = np.maximum(max_sim, np.einsum("ij,j", vectors, vectors[selected[-1]]))
    return vectors[selected]
