"""Read and write CSV datasets for external tools, with lossless round-tripping of values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from meterworks.domain import WIRE_NAMES
from meterworks.errors import MissingInputError
from meterworks.sources.versions import VersionedOutput

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable on read, so limit the number of rows per file.
ROWS_PER_FILE = 1_000_000


def write_csv_files(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, using the export column names."""
    renamed_df = df.withColumnsRenamed(WIRE_NAMES)
    renamed_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_files(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read the output of ``write_csv_files``, failing if a header or value violates the schema."""
    schema = StructType.fromDDL(ddl)
    csv_schema = StructType(
        [StructField(WIRE_NAMES.get(f.name, f.name), f.dataType) for f in schema]
    )
    # With a non-empty nullValue, an empty field is read as null and a quoted one as "".
    reader = spark.read.options(**CSV_OPTIONS, nullValue="\0", multiLine=True)
    return reader.csv(path, csv_schema, enforceSchema=False, mode="FAILFAST").toDF(
        *schema.names
    )


def write_csv_dataset(df: DataFrame, path: str) -> None:
    """Replace the CSV dataset at ``path``, creating missing directories."""
    with VersionedOutput(df.sparkSession, path).publish() as version_dir:
        write_csv_files(df, version_dir)


def read_csv_dataset(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read the latest version of the CSV dataset at ``path`` with the given DDL schema."""
    version_dir = VersionedOutput(spark, path).latest()
    if version_dir is None:
        raise MissingInputError("CSV dataset", path, "export")
    return read_csv_files(spark, version_dir, ddl)
