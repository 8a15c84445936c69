"""Model persistence, so that a classifier can be trained once and applied to many corpora."""

from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from meterworks.errors import ModelUnavailableError
from meterworks.sources.files import Files
from meterworks.sources.versions import VersionedOutput


def _to_json(value: object) -> object:
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return list(map(_to_json, value)) if isinstance(value, tuple) else value


def _from_json(value: object) -> object:
    if isinstance(value, dict):
        return np.array(value["values"], value["type"]).reshape(value["shape"])
    return tuple(map(_from_json, value)) if isinstance(value, list) else value


class Savable:
    """JSON persistence mixin for dataclasses of primitives, NumPy arrays or tuples of those."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, replacing any existing model."""
        fields = {name: _to_json(value) for name, value in vars(self).items()}
        with VersionedOutput(spark, path).publish() as version_dir:
            Files(spark).write_json(f"{version_dir}/{type(self).__name__}.json", fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``."""
        version_dir = VersionedOutput(spark, path).latest()
        fs = Files(spark)
        if version_dir is None or not fs.exists(
            model_path := f"{version_dir}/{cls.__name__}.json"
        ):
            raise ModelUnavailableError(f"No {cls.__name__} has been saved at {path}.")
        return cls(
            **{
                name: _from_json(value)
                for name, value in fs.read_json(model_path).items()
            }
        )
