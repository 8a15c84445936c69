"""Clean raw readings into one complete, valid time series per meter.

The steps, in order: drop rows with a null timestamp, deduplicate by meter and timestamp, impute
missing values, clip to the valid ranges, drop incomplete rows, and recompute power and energy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nanvl,
    struct,
    trim,
    when,
)

from meterworks.domain import VALID_RANGES, MEASURES, READING_COLUMNS, SENSOR_MEASURES
from meterworks.errors import require_columns
from meterworks.functions.electrical import (
    at_sensor_precision,
    implied_current,
    implied_power,
    interval_energy,
    is_out_of_range,
)
from meterworks.functions.numeric import clip, known
from meterworks.functions.text import parse_decimal, parse_time
from meterworks.plans.fences import block_filter_pushdown
from meterworks.plans.segments import Segments
from meterworks.plans.series import with_non_null_neighbours
from meterworks.plans.spreading import split_by_group_size

LOAD_ORDER = ("row_id",)
SERIES_KEY = ("device_id", "ts")


def normalize_nulls(readings: DataFrame) -> DataFrame:
    """Parse string measures and timestamps, converting NaN and unparseable values to null."""
    string_cols = {name for name, dtype in readings.dtypes if dtype == "string"}
    parsed = {
        m: parse_decimal(col(m)) if m in string_cols else known(m) for m in MEASURES
    }
    if "ts" in string_cols:
        parsed["ts"] = parse_time(trim("ts"))
    return readings.withColumns(parsed)


def deduplicate_readings(
    readings: DataFrame, arrival: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Keep the first row per meter and timestamp, ordered by the unique key ``arrival``.

    ``copies`` is the row count before deduplication. Uses an aggregation rather than a window so
    that partial aggregation removes duplicates before the shuffle.
    """
    value_cols = [name for name in readings.columns if name not in SERIES_KEY]
    if len(arrival) == 1:
        # Primitive types allow hash aggregation; structs force sort aggregation.
        first_row = struct(*(min_by(name, *arrival).alias(name) for name in value_cols))
    else:
        first_row = min_by(struct(*value_cols), struct(*arrival))
    return (
        readings.filter(isnotnull("ts"))
        .groupBy(*SERIES_KEY)
        .agg(first_row.alias("first"), count("*").alias("copies"))
        .select(*SERIES_KEY, "first.*", "copies")
        .select(*readings.columns, "copies")
    )


def _series_with_neighbours(
    readings: DataFrame, arrival: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    require_columns(readings, [*READING_COLUMNS, *arrival], "cleaning")
    timestamped = normalize_nulls(readings).filter(isnotnull("ts"))
    regular, skewed = split_by_group_size(timestamped, "device_id")

    # For regular-sized meters, deduplication and neighbour lookup share one shuffle and one sort.
    row_number = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(*arrival))
    series = (
        regular.repartition("device_id")
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
    )
    unsegmented = Segments.uncut(["device_id"], "ts")
    regular_result = with_non_null_neighbours(
        series.drop("_copy"), unsegmented, measures
    )
    if skewed is None:
        return regular_result
    series = deduplicate_readings(skewed, arrival).drop("copies")
    segments = Segments.of(skewed, ["device_id"], "ts")
    return regular_result.unionByName(
        with_non_null_neighbours(series, segments, measures)
    )


def _interpolate(measure: str) -> Column:
    """Fill a null by linear interpolation, or from its only non-null neighbour at the edges.

    Interpolation is by row position, not by elapsed time.
    """
    before = col(f"{measure}_before")
    after = col(f"{measure}_after")
    slope = (after["value"] - before["value"]) / (
        after["position"] - before["position"]
    )
    interpolated = slope * (col("_position") - before["position"]) + before["value"]
    # Interpolating from an infinite neighbour yields NaN; propagate the infinity instead.
    interpolated = nanvl(interpolated, known(before["value"] + after["value"]))
    return coalesce(measure, interpolated, before["value"], after["value"])


def filled_series(
    readings: DataFrame,
    arrival: Sequence[str] = LOAD_ORDER,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Deduplicate each meter's series and impute missing values, with no limit on gap length.

    The ``was_missing`` struct flags which measures were null before imputation.
    """
    filled = (
        _series_with_neighbours(readings, arrival, measures)
        .withColumn("was_missing", struct(*(isnull(m).alias(m) for m in measures)))
        .withColumns({m: _interpolate(m) for m in measures})
        .select(*readings.columns, "was_missing")
    )
    return block_filter_pushdown(filled, measures)


def gap_replacements(readings: DataFrame) -> DataFrame:
    """Return one row per missing value with its forward, backward and linear fill values."""
    fill_methods = {
        "forward_value": lambda m: col(f"{m}_before.value"),
        "backward_value": lambda m: col(f"{m}_after.value"),
        "linear_value": _interpolate,
    }

    def build_fills(measure: str) -> Column:
        values = (fill(measure).alias(name) for name, fill in fill_methods.items())
        return when(isnull(measure), struct(lit(measure).alias("measure"), *values))

    return (
        _series_with_neighbours(readings, LOAD_ORDER, MEASURES)
        .select("row_id", "device_id", "ts", inline(array(*map(build_fills, MEASURES))))
        .filter(isnotnull("measure"))
        .select("row_id", "measure", "device_id", "ts", *fill_methods)
    )


def clip_to_valid_ranges(readings: DataFrame) -> DataFrame:
    """Clip each sensor measure to its valid range."""
    return readings.withColumns({m: clip(m, *VALID_RANGES[m]) for m in SENSOR_MEASURES})


def recompute_power(readings: DataFrame) -> DataFrame:
    """Recompute power and energy from the sensor measures. Neither is clipped."""
    return readings.withColumn(
        "active_power", at_sensor_precision("active_power", implied_power())
    ).withColumn(
        "energy", at_sensor_precision("energy", interval_energy("active_power"))
    )


def finish_series(series: DataFrame) -> DataFrame:
    """Run the steps after ``filled_series``. Meters with an all-null sensor measure are dropped."""
    complete = series.drop("was_missing").dropna(subset=SENSOR_MEASURES)
    return recompute_power(clip_to_valid_ranges(complete))


def clean(readings: DataFrame, arrival: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Run all cleaning steps. Extra columns pass through, and the operation is idempotent."""
    return finish_series(filled_series(readings, arrival, SENSOR_MEASURES))


def _action_count_struct(action: str, n: Column, measure: str = "all") -> Column:
    n = coalesce(n, lit(0))
    return struct(
        lit(action).alias("action"), lit(measure).alias("measure"), n.alias("n")
    )


def cleaning_report(readings: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Count the rows dropped and the values changed by cleaning, per meter.

    Pass a precomputed ``filled_series(readings)`` as ``series`` to reuse it.
    """
    series = filled_series(readings) if series is None else series
    input_counts = readings.groupBy("device_id").agg(
        count("*").alias("rows_in"), count("ts").alias("timed")
    )
    series_counts = series.groupBy("device_id").agg(
        count("*").alias("distinct"),
        count_if(least(*(isnotnull(m) for m in SENSOR_MEASURES))).alias("rows_out"),
        *(count_if(f"was_missing.{m}").alias(f"filled_{m}") for m in MEASURES),
        *(count_if(is_out_of_range(m)).alias(f"clipped_{m}") for m in MEASURES),
    )
    actions = [
        _action_count_struct("rows_in", col("rows_in")),
        _action_count_struct("dropped_bad_time", col("rows_in") - col("timed")),
        _action_count_struct("dropped_duplicate", col("timed") - col("distinct")),
        *(
            _action_count_struct(a, col(f"{a}_{m}"), m)
            for a in ("filled", "clipped")
            for m in MEASURES
        ),
        _action_count_struct("dropped_incomplete", col("distinct") - col("rows_out")),
        _action_count_struct("rows_out", col("rows_out")),
    ]
    return (
        input_counts.join(series_counts, "device_id", "left")
        .select("device_id", inline(array(*actions)))
        .filter((col("n") > 0) | (col("action") == "rows_out"))
    )


def derive_missing_current(readings: DataFrame) -> DataFrame:
    """Derive missing current from power, voltage and power factor, and set ``is_derived``."""
    derived = at_sensor_precision("current_a", implied_current())
    return (
        normalize_nulls(readings)
        .withColumn("is_derived", isnull("current_a") & derived.isNotNull())
        .withColumn("current_a", coalesce("current_a", derived))
    )
