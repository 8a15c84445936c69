"""Queries for reading, validating and cleaning raw data."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.jobs.build import Build
from meterworks.jobs.preprocess import preprocess
from meterworks.jobs.reporting import read_report
from meterworks.operators import cleaning, parsing, validation
from meterworks.plans.spreading import ensure_min_partitions
from meterworks.plans.workspace import new_scratch_path
from meterworks.sources.landing import read_landing, split_archive, unpack_archive
from meterworks.sources.tables import read_table


def _landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    unpack_archive(read_table(spark, data_dir, "csv_files"), landing_dir)
    return landing_dir


def preprocess_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the raw exports and return the processed dataset."""
    output = new_scratch_path(spark, "preprocess")
    return preprocess(
        spark,
        _landing_folder(spark, data_dir),
        f"{output}/processed",
        f"{output}/report",
    )


def preprocess_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess the raw exports into ``output`` and return the saved per-meter summary."""
    output = output or new_scratch_path(spark, "preprocess")
    preprocess(
        spark,
        _landing_folder(spark, data_dir),
        f"{output}/processed",
        f"{output}/report",
    )
    return read_report(spark, f"{output}/report", "summary")


def build_all_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from the raw exports and return a per-meter summary."""
    return Build(
        spark, _landing_folder(spark, data_dir), new_scratch_path(spark, "build")
    ).run()


def csv_read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the raw exports into a typed reading."""
    exports = read_landing(spark, _landing_folder(spark, data_dir))
    return parsing.parse_lines(exports.lines).drop("non_numeric")


def csv_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema of each raw export and report any columns that fail."""
    exports = split_archive(
        ensure_min_partitions(read_table(spark, data_dir, "csv_files"))
    )
    return parsing.check_structure(exports.files, parsing.parse_lines(exports.lines))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's data quality issues by type."""
    return validation.validation_report(read_table(spark, data_dir, "raw_readings"))


def measure_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or implausible values by meter and measure."""
    return validation.measure_findings(read_table(spark, data_dir, "raw_readings"))


def power_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's residuals between reported power and V * I * PF."""
    return validation.power_residuals(read_table(spark, data_dir, "raw_readings"))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals between each meter's readings to check for hourly sampling."""
    return validation.sampling_gaps(read_table(spark, data_dir, "meter_history"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the raw readings."""
    return cleaning.clean(read_table(spark, data_dir, "raw_readings"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and values changed by cleaning for each meter."""
    return cleaning.cleaning_report(read_table(spark, data_dir, "raw_readings"))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward fill, backward fill and linear interpolation of each missing value."""
    return cleaning.gap_replacements(read_table(spark, data_dir, "raw_readings"))


def derive_missing_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading's current, deriving it from the other measures where missing."""
    derived_df = cleaning.derive_missing_current(
        read_table(spark, data_dir, "raw_readings")
    )
    return derived_df.select("row_id", "device_id", "ts", "current_a", "is_derived")
