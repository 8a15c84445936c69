"""Strict parsers for fields in CSV lines and JSON payloads. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

DECIMAL = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"

# Each cell is preceded by a comma. If it starts with a quote, commas are not treated as
# delimiters until after the closing quote.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*)'


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional sign, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``inf``, ``1f`` and hexadecimal.
    """
    return when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, also allowing ``T`` as the separator."""
    return when(text.rlike(TIME), text.try_cast("timestamp_ntz"))


def _unquote(cell: Column) -> Column:
    content = regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def csv_cells(line: Column) -> Column:
    """Split a CSV line into cells. Unlike ``from_csv``, this needs no fixed column count."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CELL))
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )
