"""Parse raw CSV export lines into typed readings and validate each file's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    size,
    struct,
    trim,
    when,
)

from meterworks.domain import MEASURES, WIRE_NAMES
from meterworks.functions.text import csv_cells, parse_decimal, parse_time
from meterworks.plans.fences import block_filter_pushdown

# Strings that represent null in the exports.
NULL_MARKERS = ("", "NaN", "nan", "NA", "N/A", "null", "NULL")


def _names_where(conditions: dict[str, Column]) -> Column:
    """Return the header names of the columns whose condition is true, in the given order."""
    names = (
        when(condition, WIRE_NAMES[column]) for column, condition in conditions.items()
    )
    return array_compact(array(*names))


def parse_lines(lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse each line into a reading, looking up cells by name in the file's own header.

    Missing and unparseable cells become null; no line is dropped. The ``non_numeric`` struct
    flags each measure whose cell is neither a number nor a null marker.
    ``extra_columns`` are computed from the lines and included in the output.
    """
    cells_df = lines.withColumn("cells", csv_cells(col("line"))).withColumns(
        {
            name: trim(
                get("cells", (array_position("header", wire_name) - 1).cast("int"))
            )
            for name, wire_name in WIRE_NAMES.items()
        }
    )
    typed_df = cells_df.select(
        "file_id",
        "line_no",
        "device_id",
        parse_time(col("ts")).alias("ts"),
        *(parse_decimal(col(m)).alias(m) for m in MEASURES),
        *(col(m).alias(f"{m}_text") for m in MEASURES),
        *extra_columns,
    )
    flags = (
        (isnull(m) & ~col(f"{m}_text").isin(*NULL_MARKERS)).alias(m) for m in MEASURES
    )
    return typed_df.withColumn("non_numeric", struct(*flags)).drop(
        *(f"{m}_text" for m in MEASURES)
    )


def check_structure(files: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Report each file's missing required columns or, if there are none, its non-numeric ones."""
    non_numeric_df = (
        block_filter_pushdown(parsed_df, ["non_numeric"])
        .filter(greatest(*(f"non_numeric.{m}" for m in MEASURES)))
        .groupBy("file_id")
        .agg(
            _names_where({m: bool_or(f"non_numeric.{m}") for m in MEASURES}).alias(
                "flagged"
            )
        )
    )
    empty_array = array().cast("array<string>")
    header = coalesce("header", empty_array)
    missing_flags = {
        name: ~array_contains(header, wire_name)
        for name, wire_name in WIRE_NAMES.items()
    }
    is_complete = size("missing_columns") == 0
    return (
        files.join(non_numeric_df, "file_id", "left")
        .withColumn("missing_columns", _names_where(missing_flags))
        .select(
            "file_id",
            "device_id",
            "n_rows",
            "missing_columns",
            coalesce(when(is_complete, col("flagged")), empty_array).alias(
                "non_numeric_columns"
            ),
            (is_complete & isnull("flagged")).alias("is_valid"),
        )
    )
