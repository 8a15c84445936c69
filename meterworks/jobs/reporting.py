"""Read and write reports: collections of tables that are published atomically."""

import logging
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from meterworks.errors import MissingInputError
from meterworks.plans.spreading import run_concurrently
from meterworks.plans.workspace import LARGE_ROW_OPTIONS, new_scratch_path
from meterworks.sources.versions import VersionedOutput

log = logging.getLogger(__name__)


class Report(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, each built lazily on access."""

    def __init__(self, **table_builders: Callable[[], DataFrame]):
        self._tables = table_builders

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def write(self, spark: SparkSession, output_dir: str) -> None:
        """Write the tables concurrently as Parquet, each to a new ``output_dir/<name>``."""

        def write_table(name: str) -> None:
            observation = Observation()
            writer = self[name].observe(observation, count("*").alias("rows")).write
            writer.options(**LARGE_ROW_OPTIONS).parquet(f"{output_dir}/{name}")
            log.info("%s: %d rows in %s", name, observation.get["rows"], output_dir)

        run_concurrently(spark, (partial(write_table, name) for name in self))

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically replace all tables of the report at ``path``."""
        with VersionedOutput(spark, path).publish() as version_dir:
            self.write(spark, version_dir)


def read_report(
    spark: SparkSession, path: str, table: str, upstream_job: str | None = None
) -> DataFrame:
    """Read a table from the latest report version written to ``path`` by ``upstream_job``."""
    version_dir = VersionedOutput(spark, path).latest()
    if version_dir is None:
        raise MissingInputError(f"saved {table}", path, upstream_job)
    return spark.read.parquet(f"{version_dir}/{table}")


def report_excluded_meters(
    meters: DataFrame, reason: str, output_path: str | None = None
) -> None:
    """Save excluded meters to the ``left_out`` report table and log a warning if there are any."""
    spark = meters.sparkSession
    output_path = output_path or new_scratch_path(spark, "left-out")
    Report(left_out=lambda: meters).save(spark, output_path)
    if n_excluded := read_report(spark, output_path, "left_out").count():
        log.warning(
            "Meters left out for %s: %d, listed at %s.", reason, n_excluded, output_path
        )
