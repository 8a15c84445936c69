"""Base class and shared types for load models."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from meterworks.errors import require_columns
from meterworks.plans.fences import block_filter_pushdown

# Maps a feature matrix (one column per input) to predictions within a Spark task.
Scorer = Callable[[np.ndarray], np.ndarray]


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""

    def __init__(self) -> None:
        super().__init__(
            "There are no rows to train on. The meters' histories are too short."
        )


@dataclass(frozen=True)
class LoadModel(ABC):
    """A fitted regression model that predicts load from the feature columns in ``inputs``."""

    kind: ClassVar[str]
    inputs: tuple[str, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Match features by name and raise if any is missing."""
        require_columns(df, self.inputs, f"the {self.kind} model")
        return self._predict(df)

    def _predict(self, df: DataFrame) -> DataFrame:
        scorer = self.scorer

        @pandas_udf("double")
        def predict_udf(features: pd.DataFrame) -> pd.Series:
            return pd.Series(scorer(features.to_numpy(float)))

        return block_filter_pushdown(
            df.withColumn("predicted", predict_udf(struct(*self.inputs))), ["predicted"]
        )

    @property
    @abstractmethod
    def scorer(self) -> Scorer | None:
        """The scoring function to send to executors, or None if the model is too large to send."""

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model parameters to a new folder."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, folder: str, inputs: tuple[str, ...]) -> Self:
        """Load a model saved by ``write``."""
