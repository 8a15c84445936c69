"""NumPy helpers for the lists of unequal length that tasks get from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, followed by their total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of lists of these lengths: the number of its list and its place there."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers, 0 for an empty one. Unsigned sums wrap around."""
    totals = np.cumsum(values)
    return np.diff(np.concatenate((np.zeros(1, totals.dtype), totals))[offsets])


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cost at most ``budget``. A costlier element is a slice by itself."""
    totals, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The Arrow array of the byte strings between ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one byte string."""
    width = matrix.shape[1] * matrix.itemsize
    return to_binary(matrix.tobytes(), np.arange(len(matrix) + 1) * width)


def binary_to_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """The matrix that ``rows_to_binary`` was given."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(
        len(column), width
    )
