"""Exceptions with actionable error messages for operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingInputError(FileNotFoundError):
    """A job's input dataset or directory does not exist."""

    def __init__(self, input_name: str, path: str, upstream_job: str | None = None):
        hint = f" Run the '{upstream_job}' job first." if upstream_job else ""
        super().__init__(f"No {input_name} at {path}.{hint}")


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the same table concurrently, so this write was not committed."""


class ModelUnavailableError(RuntimeError):
    """A saved model or detector is absent or cannot be read."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], operation: str
) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of ``required_columns``."""
    existing_columns = set(df.columns)
    missing = [name for name in required_columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(
            f"Columns missing for {operation}: {', '.join(missing)}"
        )
