"""Registry for load models: their parameters, plus JSON metadata (name, kind, ordered inputs)."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterworks.domain import SAMPLING_SECONDS
from meterworks.errors import ModelUnavailableError
from meterworks.models.base import LoadModel
from meterworks.models.boosting import BoostedModel
from meterworks.models.forest import ForestModel
from meterworks.models.linear import LinearModel
from meterworks.sources.csv_datasets import write_csv_files
from meterworks.sources.files import Files
from meterworks.sources.versions import VersionedOutput

MODEL_CLASSES = {
    model.kind: model for model in (LinearModel, ForestModel, BoostedModel)
}


def save_model(
    spark: SparkSession,
    model: LoadModel,
    path: str,
    metadata: dict | None = None,
    comparison: DataFrame | None = None,
) -> None:
    """Atomically replace the model, metadata and comparison table at ``path``."""
    full_metadata = {
        "model_name": model.kind,
        **(metadata or {}),
        "kind": model.kind,
        "inputs": model.inputs,
    }
    with VersionedOutput(spark, path).publish() as folder:
        model.write(spark, f"{folder}/parameters")
        Files(spark).write_json(f"{folder}/metadata.json", full_metadata)
        if comparison is not None:
            write_csv_files(comparison, f"{folder}/comparison")


def get_model_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest model version at ``path``."""
    folder = VersionedOutput(spark, path).latest()
    if folder is None:
        raise ModelUnavailableError(
            f"No saved model at {path}. Run the 'train' job first."
        )
    return folder


@contextmanager
def reading_model(spark: SparkSession, path: str) -> Iterator[tuple[str, dict]]:
    """Yield the model's folder and metadata, wrapping failures in ``ModelUnavailableError``."""
    folder = get_model_folder(spark, path)
    try:
        yield folder, Files(spark).read_json(f"{folder}/metadata.json")
    except Exception as exc:
        message = f"The model at {folder} cannot be read. Run the 'train' job again."
        raise ModelUnavailableError(message) from exc


def load_model_metadata(spark: SparkSession, path: str) -> dict:
    """Load the metadata for the saved model and its training run."""
    with reading_model(spark, path) as (_, metadata):
        return metadata


def sampling_seconds(spark: SparkSession, path: str) -> int:
    """Return the sampling interval of the saved model's training data, in seconds."""
    return load_model_metadata(spark, path).get("sampling_seconds", SAMPLING_SECONDS)


def load_model(spark: SparkSession, path: str) -> LoadModel:
    """Load the saved model, choosing its class from the ``kind`` in its metadata."""
    with reading_model(spark, path) as (folder, metadata):
        model_class = MODEL_CLASSES[metadata["kind"]]
        inputs = tuple(metadata["inputs"])
        return model_class.read(spark, f"{folder}/parameters", inputs)
