"""Helpers for building small test datasets and comparing tables."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterworks.queries import equivalent_sql
from meterworks.sources.tables import COLUMNS, READING_SCHEMA, table_path

RAW_SCHEMA = f"row_id bigint, {READING_SCHEMA}"
START = datetime(2025, 8, 25)
NAN, INF = math.nan, math.inf

# Synthetic meter IDs covering case, whitespace, escaping and Unicode edge cases.
EDGE_CASE_IDS = [
    "EM-1",
    "em-1",
    "EM-1 ",
    'EM-2, "annex"',
    "Zähler/Küche №3",
    "a\\b",
    "a\nb",
    "",
]


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START`` (Monday, 2025-08-25 00:00)."""
    return START + timedelta(hours=offset)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def make_reading(
    device_id: str, ts: datetime | None, power: float = 460.0, **changed: float | None
) -> tuple:
    """Build a physically consistent reading at ``power``, then apply the ``changed`` overrides."""
    measures = {
        "voltage": 230.0,
        "current_a": power / 230.0,
        "power_factor": 1.0,
        "frequency": 50.0,
        "active_power": float(power),
        "energy": power / 1000,
    }
    return (device_id, ts, *(measures | changed).values())


def make_history(spark: SparkSession, loads: dict[str, Iterable[float]]) -> DataFrame:
    """Create a DataFrame of hourly readings from each meter's loads, beginning at ``START``."""
    rows = (
        make_reading(d, hour(i), p)
        for d, series in loads.items()
        for i, p in enumerate(series)
    )
    return make_df(spark, READING_SCHEMA, rows)


def make_raw_readings(spark: SparkSession, readings: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of raw readings, assigning ``row_id`` from 1 in input order."""
    return make_df(spark, RAW_SCHEMA, ((i, *row) for i, row in enumerate(readings, 1)))


def generate_hourly_loads(
    n_hours: int, seed: int, base_load: float = 800.0
) -> list[float]:
    """Generate ``n_hours`` hourly loads with a daily cycle and Gaussian noise."""
    cycle = 1 + 0.5 * np.sin(np.arange(n_hours) * math.tau / 24)
    return (
        (base_load * cycle + np.random.default_rng(seed).normal(0, 25, n_hours))
        .round(2)
        .tolist()
    )


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``order_by`` if given."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (default: the column itself)."""
    return [row[name] for row in records(df, *order_by or [name])]


def collect_single_row(df: DataFrame) -> dict:
    """Return the only row as a dictionary, raising unless there is exactly one."""
    (row,) = records(df)
    return row


@contextmanager
def settings(spark: SparkSession, changed: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query's equivalent SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(equivalent_sql(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, absolute: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Doubles are compared with relative tolerance 1e-9 and absolute tolerance ``absolute``.
    """
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names, [
        t.column_names for t in tables
    ]
    assert len(tables[0]) == len(tables[1]), [len(t) for t in tables]
    sortable_fields = [
        field for field in tables[0].schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: f.type == pa.float64())
    ]
    left, right = (table.sort_by(sort_keys) for table in tables)
    for name in left.column_names:
        a, b = left[name], right[name]
        value_types = [
            getattr(values.type, "value_type", values.type) for values in (a, b)
        ]
        assert value_types[0] == value_types[1], f"{name}: {a.type} is not {b.type}"
        if a.type == pa.float64():
            assert a.is_null() == b.is_null(), f"{name}: nulls differ"
            np.testing.assert_allclose(
                a.to_numpy(), b.to_numpy(), 1e-9, absolute, err_msg=name
            )
        else:
            mismatches = [
                (x, y) for x, y in zip(a.to_pylist(), b.to_pylist()) if x != y
            ]
            assert not mismatches, f"{name}: {mismatches[:5]}"
