"""Moving numbers between Arrow batches and NumPy inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """The given columns as doubles, one row per input row."""
    return np.column_stack([np.asarray(rows[name], dtype=float) for name in columns])


def to_single_row_table(**values: object) -> pa.Table:
    """A table of one row, in which NumPy arrays become list cells of the same element type."""
    return pa.table({name: pa.array([value]) for name, value in values.items()})


def get_list_cell(table: pa.Table, column: str, row: int = 0) -> np.ndarray:
    """One list cell as a NumPy array."""
    return np.asarray(pc.list_flatten(table[column].slice(row, 1)))


def cells(x: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``x[rows, columns]``, several times faster."""
    return x.ravel()[rows * x.shape[1] + columns]


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the numbers of the rows that have it."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
