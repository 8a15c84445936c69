"""Ordinary least squares using tall-and-skinny QR (Demmel et al., 2012).

Each task reduces its rows to a triangular factor with one row per column, and the factors are
reduced the same way after a small shuffle. MLlib's solver is unsuitable here: the rolling mean of
three lags is collinear with the other features, and on singular systems MLlib falls back to an
iterative solver that stops before fully converging.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterworks.models.arrays import to_matrix
from meterworks.models.base import LoadModel, NoTrainingRowsError, Scorer
from meterworks.operators.features import FEATURE_COLUMNS, TARGET
from meterworks.plans.fences import block_filter_pushdown
from meterworks.sources.files import Files

# Singular values below this fraction of the design matrix norm are treated as rounding noise.
RANK_TOLERANCE = 1e-12


def solve_least_squares(system: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients for rows of ``[1, inputs..., target]``.

    For a rank-deficient system, return the minimum-norm solution. The norm excludes the intercept.
    """
    factor = np.linalg.qr(system, mode="r")
    # Below its first row, the R factor describes the centred inputs and target.
    means = factor[0, 1:] / factor[0, 0]
    inputs = factor[1:, 1:-1]
    target = factor[1:, -1]
    u, singular_values, vt = np.linalg.svd(inputs, full_matrices=False)
    nonzero = singular_values > RANK_TOLERANCE * np.linalg.norm(factor[:, :-1])
    coefficients = vt[nonzero].T @ (u[:, nonzero].T @ target / singular_values[nonzero])
    return np.concatenate([[means[-1] - means[:-1] @ coefficients], coefficients])


def _factorize_groups(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the group and R factor for each run of consecutive rows with the same ``group``."""

    def iter_blocks() -> Iterator[tuple[str, np.ndarray]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["group"])
            blocks = np.split(to_matrix(batch, columns), runs.run_ends.to_numpy())
            yield from zip(runs.values.to_pylist(), blocks)

    for group, run in groupby(iter_blocks(), key=lambda block: block[0]):
        factor = np.empty((0, len(columns)))
        for _, block in run:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        yield group, factor


def fit_groups(
    rows: DataFrame, group: Column, inputs: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Fit one model per value of the string column ``group``.

    The ``weights`` column holds the intercept followed by the coefficients. A group may span any
    number of partitions. The shuffle is small if its rows are contiguous within each partition,
    as they are after a window function.
    """
    columns = ["one", *inputs, TARGET]
    system = rows.withColumn("one", lit(1.0)).select(
        group.alias("group"), *(col(name).cast("double") for name in columns)
    )

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, factor in _factorize_groups(batches, columns):
            yield pa.record_batch(
                {"group": [key] * len(factor), **dict(zip(columns, factor.T))}
            )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, factor in _factorize_groups(batches, columns):
            yield pa.record_batch(
                {"group": [key], "weights": [solve_least_squares(factor)]}
            )

    return (
        system.mapInArrow(factorize_partition, system.schema)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(solve_partition, "group string, weights array<double>")
    )


def linear_combination(
    weights: Sequence[float] | Column, inputs: Sequence[str]
) -> Column:
    """Build the prediction column from an intercept followed by one coefficient per feature."""
    return sum(
        (col(name) * weights[i] for i, name in enumerate(inputs, 1)), lit(weights[0])
    )


@dataclass(frozen=True)
class LinearModel(LoadModel):
    """A fitted linear model. ``weights`` holds the intercept, then one coefficient per feature."""

    kind = "linear"
    weights: tuple[float, ...]

    def _predict(self, rows: DataFrame) -> DataFrame:
        predicted = linear_combination(self.weights, self.inputs)
        return block_filter_pushdown(
            rows.withColumn("predicted", predicted), ["predicted"]
        )

    @property
    def scorer(self) -> Scorer:
        intercept, *coefficients = self.weights
        return lambda x: sum(map(np.multiply, x.T, coefficients), intercept)

    def write(self, spark: SparkSession, folder: str) -> None:
        Files(spark).write_json(f"{folder}/weights.json", {"weights": self.weights})

    @classmethod
    def read(cls, spark: SparkSession, folder: str, inputs: tuple[str, ...]) -> Self:
        return cls(
            inputs, tuple(Files(spark).read_json(f"{folder}/weights.json")["weights"])
        )


@dataclass(frozen=True)
class LeastSquares:
    """Learner for ``LinearModel``, with an intercept and no regularization."""

    reads_rows_once = True

    def fit(
        self, rows: DataFrame, inputs: Sequence[str] = FEATURE_COLUMNS
    ) -> LinearModel:
        """Fit one model to all rows in a single pass."""
        fitted = fit_groups(rows, lit("fleet"), inputs).collect()
        if not fitted:
            raise NoTrainingRowsError
        return LinearModel(tuple(inputs), tuple(fitted[0].weights))
