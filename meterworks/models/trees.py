"""Regression trees stored as flat node arrays."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterworks.models.arrays import get_list_cell

TREES_SCHEMA = (
    "roots array<int>, feature array<smallint>, value array<double>, left array<int>"
)
LEAF = -1


class Trees(NamedTuple):
    """Multiple trees stored in one set of node arrays.

    A row goes to node ``left`` if its ``feature`` is at most ``value``, and otherwise to node
    ``left + 1``. At a leaf, ``value`` is the tree's output.
    """

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray

    @classmethod
    def of(
        cls, roots: Sequence, feature: Sequence, value: Sequence, left: Sequence
    ) -> "Trees":
        """Build trees, casting the arrays to the types in ``TREES_SCHEMA``."""
        dtypes = (np.int32, np.int16, np.float64, np.int32)
        return cls(*map(np.asarray, (roots, feature, value, left), dtypes))

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate all trees in ``parts`` into one set of node arrays."""
        parts = parts or [cls.of([], [], [], [])]
        offsets = np.cumsum([0] + [len(part.value) for part in parts])
        shifted = [
            p._replace(roots=p.roots + offset, left=p.left + offset)
            for p, offset in zip(parts, offsets)
        ]
        return cls.of(*map(np.concatenate, zip(*shifted)))

    @classmethod
    def from_row(cls, table: pa.Table, row: int = 0) -> "Trees":
        """Read the trees from one row of a table with ``TREES_SCHEMA``."""
        return cls(*(get_list_cell(table, name, row) for name in cls._fields))

    @classmethod
    def from_table(cls, table: pa.Table) -> "Trees":
        """Read the trees from all rows of a table with ``TREES_SCHEMA``."""
        return cls.joined([cls.from_row(table, row) for row in range(len(table))])

    def as_lists(self) -> dict[str, list]:
        """Return the arrays as JSON-serializable keyword arguments for ``of``."""
        return {name: array.tolist() for name, array in self._asdict().items()}

    def with_outputs(self, transform: Callable[[np.ndarray], np.ndarray]) -> "Trees":
        """Return the trees with ``transform`` applied to their leaf values."""
        return self._replace(
            value=np.where(self.feature == LEAF, transform(self.value), self.value)
        )

    def grafted(self, leaves: np.ndarray, subtrees: "Trees") -> "Trees":
        """Return the trees with each of ``leaves`` replaced by the corresponding subtree."""
        combined = Trees.joined([self, subtrees])
        for array in (combined.feature, combined.value, combined.left):
            array[leaves] = array[combined.roots[len(self.roots) :]]
        return combined._replace(roots=self.roots)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row of ``x`` reaches in each tree."""
        x, node = np.ascontiguousarray(x), np.repeat(self.roots.astype(int), len(x))
        offsets = np.tile(np.arange(len(x)) * x.shape[1], len(self.roots))
        active, current = np.arange(len(node)), node
        while active.size:
            feature = self.feature.take(current)
            is_internal = feature != LEAF
            # Filtering out rows that have reached a leaf is only worthwhile when there are many.
            if 3 * np.count_nonzero(is_internal) < 2 * len(is_internal):
                node[active], remaining = current, np.flatnonzero(is_internal)
                active, current, offsets = (
                    a.take(remaining) for a in (active, current, offsets)
                )
            else:
                goes_right = x.take(offsets + feature) > self.value.take(current)
                current = np.where(
                    is_internal, self.left.take(current) + goes_right, current
                )
        return np.ascontiguousarray(node.reshape(len(self.roots), len(x)).T)

    def total(self, x: np.ndarray) -> np.ndarray:
        """Return the sum of the trees' outputs for each row of ``x``."""
        chunks = np.array_split(x, len(x) // 1024 + 1)
        return np.concatenate(
            [self.value[self.leaves(chunk)].sum(axis=1) for chunk in chunks]
        )
