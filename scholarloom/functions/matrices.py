"""Convert between Arrow columns and NumPy matrices on executors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray
# Deserialises a binary column into a matrix with one row per value.
Unpacker = Callable[[ArrowColumn], np.ndarray]

# Chunks of this size fit in the CPU cache.
_MAX_VALUES_PER_CHUNK = 2**16


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_lists(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. Every list must have length ``width``."""
    return (
        to_contiguous_array(column)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), width)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * width, pa.int32()), matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise each row to a binary value. Spark copies binary values in bulk, but lists element by element."""
    n_rows, width = matrix.shape
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(width * matrix.itemsize), n_rows, [None, data]
    ).cast(pa.binary())


def unpack(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Deserialise the output of :func:`pack_rows` into a read-only matrix. The column must not be empty."""
    row_bytes = len(column[0].as_py())
    rows = to_contiguous_array(column).cast(pa.binary(row_bytes))
    data = rows.buffers()[1].slice(rows.offset * row_bytes, len(rows) * row_bytes)
    return np.frombuffer(data, dtype).reshape(len(rows), -1)


def grouped_sums(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the selected matrix rows by group. ``row_indices`` and ``group_ids`` are parallel arrays.

    A row that occurs more than once in a group is weighted by its count, and rows are added in index order, so the same
    multiset of indices always gives exactly the same floating-point sum.
    """
    pair_keys, counts = np.unique(
        group_ids.astype(np.int64) * len(matrix) + row_indices, return_counts=True
    )
    pair_groups, pair_rows = np.divmod(pair_keys, len(matrix))
    return weighted_sums(matrix, pair_rows, counts.astype(float), pair_groups, n_groups)


def weighted_sums(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    weights: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Compute the weighted sum of the selected matrix rows by group. ``group_ids`` must be sorted.

    Groups of equal size are summed together, in chunks with a bounded number of rows.
    """
    sizes = np.bincount(group_ids, minlength=n_groups)
    starts = np.cumsum(sizes) - sizes
    sums = np.zeros((n_groups, matrix.shape[1]))
    for size in np.unique(sizes[sizes > 0]):
        size_bucket = np.flatnonzero(sizes == size)
        for chunk in np.array_split(
            size_bucket,
            1 + len(size_bucket) * size * matrix.shape[1] // _MAX_VALUES_PER_CHUNK,
        ):
            idx = starts[chunk, None] + np.arange(size)
            sums[chunk] = np.einsum(
                "gp,gpv->gv",
                weights[idx],
                matrix[row_indices[idx]].astype(float, copy=False),
            )
    return sums


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
