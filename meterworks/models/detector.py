"""Fleet-wide anomaly detector: an isolation forest with feature scaling and a score threshold.

A flag marks a reading as a statistical outlier. It does not necessarily indicate a fault.
"""

from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, pandas_udf, struct, when

from meterworks.domain import ANOMALY, NORMAL, SEED
from meterworks.errors import ModelUnavailableError, require_columns
from meterworks.functions.numeric import is_finite, lot
from meterworks.models.arrays import to_matrix, to_single_row_table
from meterworks.models.isolation import ISOLATION_SCHEMA, IsolationTrees
from meterworks.operators.profiling import centre_and_scale
from meterworks.operators.selection import sampling_threshold
from meterworks.plans.quantiles import exact_quantiles
from meterworks.plans.spreading import ensure_min_partitions
from meterworks.plans.workspace import materialize
from meterworks.sources.files import Files
from meterworks.sources.versions import VersionedOutput

DETECTOR_INPUTS = ("active_power", "current_a", "voltage", "power_factor")


@dataclass(frozen=True)
class IsolationForest:
    """Detector hyperparameters. ``contamination`` is the fraction of training rows to flag."""

    inputs: tuple[str, ...] = DETECTOR_INPUTS
    n_trees: int = 200
    tree_rows: int = 256
    contamination: float = 0.02
    seed: int = SEED

    @property
    def pool_rows(self) -> int:
        """Size of the shared training sample: the maximum number of rows drawn by all trees."""
        return self.n_trees * self.tree_rows

    def grow(self, x: np.ndarray) -> IsolationTrees:
        """Fit the trees on ``x``, whose row order must not depend on the partitioning."""
        return IsolationTrees.grow(x, self.n_trees, self.tree_rows, self.seed)

    def fit(self, readings: DataFrame) -> "Detector":
        """Fit a detector on all readings."""
        require_columns(readings, self.inputs, "anomaly detection")
        return self.fit_and_label(readings.select("device_id", "ts", *self.inputs))[0]

    def fit_and_label(self, readings: DataFrame) -> tuple["Detector", DataFrame]:
        """Fit a detector and label the readings, reusing the scores that set its threshold."""
        require_columns(readings, self.inputs, "anomaly detection")
        valid_df = readings.where(reduce(and_, map(is_finite, self.inputs)))
        n_rows, *scaling = valid_df.agg(
            count("*"), *map(centre_and_scale, self.inputs)
        ).first()
        if n_rows == 0:
            raise ValueError("There are no complete readings to fit the detector on.")
        centre, scale = zip(*scaling)

        def fit_trees(sample: pa.Table) -> pa.Table:
            x = to_matrix(
                sample.sort_by("ticket").slice(0, self.pool_rows), self.inputs
            )
            return to_single_row_table(**self.grow((x - centre) / scale)._asdict())

        sample_key = lot("device_id", "ts", *self.inputs, seed=self.seed)
        # A single group is safe here because the settings bound the sample size.
        trees_df = (
            valid_df.select(*self.inputs, sample_key.alias("ticket"))
            .where(col("ticket") < sampling_threshold(self.pool_rows, n_rows))
            .groupBy()
            .applyInArrow(fit_trees, ISOLATION_SCHEMA)
        )
        detector = Detector(
            self, centre, scale, IsolationTrees.from_row(trees_df.toArrow()), -1.0
        )
        scored = materialize(
            detector.score(ensure_min_partitions(readings)), "anomaly-scores"
        )
        cutoff = exact_quantiles(
            scored, [], "anomaly_score", {"threshold": self.contamination}
        )
        detector = replace(detector, threshold=cutoff.first().threshold)
        return detector, detector.flag(scored)


@dataclass(frozen=True)
class Detector:
    """A fitted detector. Its size depends only on the settings and is about 1 MB by default."""

    settings: IsolationForest
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    trees: IsolationTrees
    threshold: float

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` to a batch or streaming DataFrame (null if an input is missing)."""
        require_columns(readings, self.settings.inputs, "anomaly detection")
        return readings.withColumn("anomaly_score", self._score())

    def flag(self, scored: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` and ``anomaly_status`` to scored rows."""
        is_anomaly = col("anomaly_score") < self.threshold
        status = when(is_anomaly, ANOMALY).when(~is_anomaly, NORMAL)
        return scored.withColumns({"is_anomaly": is_anomaly, "anomaly_status": status})

    def label(self, readings: DataFrame) -> DataFrame:
        """Score and flag each reading based only on its own measurements."""
        return self.flag(self.score(readings))

    def _score(self) -> Column:
        trees = self.trees
        centre = self.centre
        scale = self.scale

        @pandas_udf("double")
        def isolation_score(features: pd.DataFrame) -> pd.Series:
            x = (features.to_numpy(float) - centre) / scale
            return pd.Series(trees.score(x)).mask(np.isnan(x).any(axis=1))

        return isolation_score(struct(*self.settings.inputs))


def save_detector(spark: SparkSession, detector: Detector, path: str) -> None:
    """Save the detector to ``path``, replacing the current version."""
    metadata = {
        "settings": asdict(detector.settings),
        "centre": detector.centre,
        "scale": detector.scale,
        "threshold": detector.threshold,
    }
    with VersionedOutput(spark, path).publish() as folder:
        spark.createDataFrame(
            to_single_row_table(**detector.trees._asdict())
        ).write.parquet(f"{folder}/trees")
        Files(spark).write_json(f"{folder}/detector.json", metadata)


def has_detector(spark: SparkSession, path: str) -> bool:
    """Return whether a detector has been saved at ``path``."""
    return VersionedOutput(spark, path).latest() is not None


def load_detector(spark: SparkSession, path: str) -> Detector:
    """Load the latest detector from ``path``. It produces the same scores as the original."""
    folder = VersionedOutput(spark, path).latest()
    if folder is None:
        raise ModelUnavailableError(
            f"No fitted detector at {path}. Run the 'detect' job first."
        )
    try:
        metadata = Files(spark).read_json(f"{folder}/detector.json")
        settings = IsolationForest(
            tuple(metadata["settings"].pop("inputs")), **metadata["settings"]
        )
        trees = spark.read.schema(ISOLATION_SCHEMA).parquet(f"{folder}/trees").toArrow()
        scaling = tuple(metadata["centre"]), tuple(metadata["scale"])
        return Detector(
            settings, *scaling, IsolationTrees.from_row(trees), metadata["threshold"]
        )
    except Exception as exc:
        raise ModelUnavailableError(
            f"The detector at {folder} cannot be read."
        ) from exc
