"""Shared helpers for the embedding operators: vector validation and exact cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, exists, forall, when

_PAIR_BATCH_SIZE = 4096
# Upper bound on the cosine error in half precision, which perturbs each unit vector by at most 2^-11.
COARSE_ERROR = 0.002


def nullify_invalid_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, setting the vector to null if it is all zeros or has a non-finite value.

    Single-precision vectors keep their type through shuffles; tasks upcast them losslessly.
    """
    ((_, stored_type),) = embeddings.select(vector_column).dtypes
    vector = col(vector_column).cast(
        stored_type if stored_type == "array<float>" else "array<double>"
    )
    is_valid = forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )
    return embeddings.select(
        col(id_column).alias("id"), when(is_valid, vector).alias("vector")
    )


def num_partitions_for(row_count: Column, max_rows: int) -> Column:
    return ceil(row_count / max_rows).cast("int")


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix of L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each distinct vector dimension to its row indices and unit vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    indices_by_length = {
        length: np.flatnonzero(lengths == length)
        for length in np.unique(lengths).tolist()
    }
    return {
        length: (indices, unit_vectors(vectors.take(indices)))
        for length, indices in indices_by_length.items()
    }


def coarse(vector_column: str) -> Column:
    """Encode the unit vector as float16 bytes, to reduce shuffle size where vectors are replicated."""

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        packed = np.empty(len(vectors), object)
        for row_indices, unit_vecs in group_by_dimension(vectors).values():
            for row_index, unit_vec in zip(row_indices, unit_vecs.astype(np.float16)):
                packed[row_index] = unit_vec.tobytes()
        return pa.array(packed, pa.binary())

    return pack(vector_column)


def unpack_coarse_vectors(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode ``coarse`` vectors of equal dimension into a float32 matrix."""
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.float16)
        .reshape(len(packed), -1)
        .astype(np.float32)
    )


def exact_cosine(left_column: str, right_column: str) -> Column:
    """Compute the double-precision cosine similarity of two vector columns of equal dimension."""

    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = np.empty(len(left))
        for row_indices, unit_vecs in group_by_dimension(left).values():
            scores[row_indices] = np.einsum(
                "ij,ij->i", unit_vecs, unit_vectors(right.take(row_indices))
            )
        return pa.array(scores)

    return cosine.asNondeterministic()(left_column, right_column)


def cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair of unit vectors ``left[left_rows[i]]`` and ``right[right_rows[i]]``."""
    scores = np.empty(len(left_rows))
    for start in range(0, len(scores), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return scores.clip(-1, 1)


def ragged_lists(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Build one list per row of ``values`` from the entries selected by ``mask``."""
    counts = mask.reshape(len(values), -1).sum(axis=1)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values[mask]
    )
