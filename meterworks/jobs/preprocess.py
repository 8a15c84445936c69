"""Build the processed dataset from a directory of raw CSV exports."""

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from meterworks.domain import DERIVED_MEASURES, READING_COLUMNS
from meterworks.jobs.reporting import Report
from meterworks.operators import cleaning, validation
from meterworks.operators.parsing import check_structure, parse_lines
from meterworks.plans.joins import lookup_join
from meterworks.plans.workspace import checkpoint, materialize
from meterworks.sources.files import Files
from meterworks.sources.landing import LandingFolder
from meterworks.sources.processed import write_processed
from meterworks.sources.versions import VersionedOutput

LANDING_ORDER = ("file_id", "line_no")


def preprocess(
    spark: SparkSession, landing_path: str, processed_path: str, report_path: str
) -> DataFrame:
    """Validate and clean the raw exports, then write and return the processed dataset.

    Files with missing columns or non-numeric values in numeric columns are rejected entirely.
    Nothing is dropped silently: the report lists the quarantined files with their errors and lines,
    all data quality issues in the other files, all cleaning actions, and a ``summary`` of the
    counts. The dataset is written last.
    """
    landing = LandingFolder(spark, landing_path)
    files, parsed = _scan_landing_files(landing)
    rejected_files = checkpoint(check_structure(files, parsed).filter(~col("is_valid")))
    rejected_ids = rejected_files.select("file_id")
    readings = lookup_join(
        parsed.drop("non_numeric"), rejected_ids, "file_id", ["line_no"], "anti"
    )

    # Computed lazily for the cleaning report, concurrently with the other table writes.
    @cache
    def get_filled_series() -> DataFrame:
        return materialize(
            cleaning.filled_series(readings, LANDING_ORDER), "filled-series"
        )

    detail_report = Report(
        cleaning=lambda: cleaning.cleaning_report(readings, get_filled_series()),
        quarantined_files=lambda: rejected_files,
        quarantined_lines=lambda: landing.exports(rejected_ids).lines,
        validation=lambda: validation.validation_report(readings),
        measure_findings=lambda: validation.measure_findings(readings),
    )
    with VersionedOutput(spark, report_path).publish() as version_dir:
        detail_report.write(spark, version_dir)
        Report(
            summary=lambda: _build_summary(landing.listed, rejected_files, version_dir)
        ).write(spark, version_dir)
        Files(spark).write_json(
            f"{version_dir}/recomputed.json", {"recomputed": DERIVED_MEASURES}
        )
    return write_processed(
        cleaning.finish_series(get_filled_series()).select(*READING_COLUMNS),
        processed_path,
    )


def _scan_landing_files(landing: LandingFolder) -> tuple[DataFrame, DataFrame]:
    """Return the file metadata (with headers) and parsed lines, scanning the raw text once."""
    is_header = col("line_no") == 0
    file_metadata = when(is_header, struct("header", "n_rows")).alias("file")
    parsed = materialize(
        parse_lines(landing.exports().all_lines, file_metadata), "parsed-exports"
    )
    headers = parsed.filter(is_header).select("file_id", "file.*")
    files = landing.listed.select("file_id", "device_id").join(
        headers, "file_id", "left"
    )
    return files.fillna({"n_rows": 0}), parsed.filter(~is_header).drop("file")


def _build_summary(
    files: DataFrame, rejected_files: DataFrame, report_dir: str
) -> DataFrame:
    """Aggregate the saved report tables into a count ``n`` per meter, ``item`` and ``subject``."""
    row_findings, measure_findings, cleaning_actions = (
        files.sparkSession.read.parquet(f"{report_dir}/{name}")
        for name in ("validation", "measure_findings", "cleaning")
    )
    row_metrics = ["invalid_timestamps", "duplicate_timestamps", "power_mismatches"]
    measure_metrics = [
        col("n_missing").alias("missing_values"),
        col("n_out_of_range").alias("out_of_range"),
    ]
    id_columns = ["device_id", col("measure").alias("subject")]
    count_dfs = [
        files.selectExpr("device_id", "'files_in' AS item"),
        files.selectExpr("device_id", "'rows_out' AS item", "0L AS n"),
        rejected_files.selectExpr("device_id", "'files_refused' AS item"),
        *(
            rejected_files.selectExpr(
                "device_id", f"'{item}' AS item", f"explode({item}) AS subject"
            )
            for item in ("missing_columns", "non_numeric_columns")
        ),
        row_findings.unpivot("device_id", row_metrics, "item", "n"),
        measure_findings.unpivot(id_columns, measure_metrics, "item", "n"),
        cleaning_actions.withColumnsRenamed({"action": "item", "measure": "subject"}),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs)
        .fillna({"subject": "all", "n": 1})
        .groupBy("device_id", "item", "subject")
        .agg(F.sum("n").alias("n"))
        .filter((col("n") > 0) | (col("item") == "rows_out"))
    )
