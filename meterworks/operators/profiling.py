"""Descriptive statistics for data profiling."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from meterworks.domain import MEASURES
from meterworks.functions.clock import seconds_between
from meterworks.functions.numeric import clip, finite, is_finite
from meterworks.operators.cleaning import normalize_nulls
from meterworks.plans.joins import lookup_join
from meterworks.plans.quantiles import exact_quantiles
from meterworks.plans.spreading import (
    split_by_group_size,
    coalesce_for_sketches,
    repartition_by_keys,
)
from meterworks.plans.workspace import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def dataset_summary(readings: DataFrame) -> DataFrame:
    """Summarise each meter's raw rows: count, time range, defects, power range and daily energy."""
    n_rows = count("*")
    n_distinct_ts = count_distinct("ts") + F.max(isnull("ts").cast("int"))
    whole_days = floor(seconds_between(F.min("ts"), F.max("ts")) / 86_400)
    return (
        normalize_nulls(readings)
        .groupBy("device_id")
        .agg(
            n_rows.alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(sum(isnull(c).cast("int") for c in ("ts", *MEASURES))).alias(
                "missing_cells"
            ),
            (n_rows - n_distinct_ts).alias("duplicate_ts"),
            F.min("active_power").alias("min_power_w"),
            avg("active_power").alias("mean_power_w"),
            F.max("active_power").alias("max_power_w"),
            coalesce(F.sum("energy"), lit(0.0)).alias("total_energy_kwh"),
            greatest(whole_days, lit(1)).alias("span_days"),
        )
        .withColumn("kwh_per_day", col("total_energy_kwh") / col("span_days"))
    )


def finite_values(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot the measures into ``measure`` and ``value`` columns, keeping only finite values."""
    return readings.unpivot([], list(measures), "measure", "value").filter(
        is_finite("value")
    )


def describe(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute each measure's fleet-wide count, mean, stddev, min, max and exact quartiles."""
    stats = (
        struct(
            lit(m).alias("measure"),
            count(m).alias("n"),
            avg(m).alias("mean_value"),
            stddev_samp(m).alias("std_value"),
            F.min(m).alias("min_value"),
            F.max(m).alias("max_value"),
        )
        for m in measures
    )
    quartiles = exact_quantiles(
        finite_values(readings, measures), ["measure"], "value", QUARTILES
    )
    return (
        readings.select(*(finite(m).alias(m) for m in measures))
        .agg(array(*stats).alias("moments"))
        .select(inline("moments"))
        .join(quartiles, "measure", "left")
        .select(
            "measure",
            "n",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def approximate_quartiles(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate quartiles per meter and measure. Sketch size is independent of the row count."""
    fractions = list(QUARTILES.values())
    sketches = [
        struct(
            lit(m).alias("measure"),
            count(m).alias("n"),
            F.min(m).alias("min_value"),
            percentile_approx(m, fractions, SKETCH_ACCURACY).alias("found"),
            F.max(m).alias("max_value"),
        )
        for m in measures
    ]

    def aggregate_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("device_id").agg(array(*sketches).alias("sketches"))

    values_df = readings.select("device_id", *(finite(m).alias(m) for m in measures))
    regular_df, skewed_df = split_by_group_size(values_df, "device_id")
    # A regular meter's rows are smaller than its sketches, so only pre-aggregate skewed meters.
    sketches_df = aggregate_sketches(repartition_by_keys(regular_df, "device_id"))
    if skewed_df is not None:
        sketches_df = sketches_df.union(
            aggregate_sketches(coalesce_for_sketches(skewed_df))
        )
    quartiles = (col("found")[i].alias(name) for i, name in enumerate(QUARTILES))
    return (
        sketches_df.select("device_id", inline("sketches"))
        .filter(col("n") > 0)
        .select("device_id", "measure", "n", "min_value", *quartiles, "max_value")
    )


def _pearson(a: str, b: str) -> Column:
    """Return Pearson's r, or null for a constant column, where ``corr`` would divide by zero."""
    denominator = sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b))
    return clip(try_divide(regr_sxy(a, b), denominator), -1.0, 1.0)


def correlation_matrix(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute Pearson's r for each ordered pair of measures, over rows where both are finite."""
    pairs = list(combinations_with_replacement(measures, 2))
    pair_structs = (
        struct(lit(i).alias("pair"), col(a).alias("a"), col(b).alias("b"))
        for i, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        readings.select(*(finite(m).alias(m) for m in measures))
        .select(inline(array(*pair_structs)))
        .groupBy("pair")
        .agg(
            regr_count("a", "b").alias("n_pairs"),
            _pearson("a", "b").alias("correlation"),
        )
    )
    matrix_cells = (
        struct(
            lit(i).alias("pair"), lit(a).alias("measure_a"), lit(b).alias("measure_b")
        )
        for i, pair in enumerate(pairs)
        for a, b in dict.fromkeys([pair, pair[::-1]])
    )
    return (
        readings.sparkSession.range(1)
        .select(inline(array(*matrix_cells)))
        .join(correlations_df, "pair", "left")
        .fillna(0, "n_pairs")
        .drop("pair")
    )


def histogram(df: DataFrame, key: str, column: str, bins: int) -> DataFrame:
    """Count values in equal-width bins between each key's min and max, including empty bins.

    The last bin includes its upper edge. A constant value gets a range of width 1 centred on it.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}.")
    margin = when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    ranges_df = df.groupBy(key).agg(
        (F.min(column) - margin).alias("low"), (F.max(column) + margin).alias("high")
    )
    low = col("low")
    width = col("high") - col("low")
    bin_index = least(
        floor(try_divide((col(column) - low) * bins, width)), lit(bins - 1)
    )
    return (
        lookup_join(df, checkpoint(ranges_df), key, df.columns, "inner")
        .groupBy(key, "low", "high", bin_index.cast("int").alias("bin"))
        .count()
        .groupBy(key, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            key,
            "bin",
            (low + col("bin") * width / bins).alias("bin_start"),
            (low + (col("bin") + 1) * width / bins).alias("bin_end"),
            coalesce(col("counts")[col("bin")], lit(0)).alias("n"),
        )
    )


def centre_and_scale(measure: str) -> Column:
    """Aggregate to the mean and population stddev, or to the value and 1 for a constant measure."""
    is_constant = F.min(measure) == F.max(measure)
    return struct(
        when(is_constant, F.min(measure)).otherwise(avg(measure)).alias("centre"),
        when(is_constant, 1.0).otherwise(stddev_pop(measure)).alias("scale"),
    )


def standardise(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``z_<measure>``, the z-score of each measure over the whole table."""
    scaling = readings.agg(
        struct(*(centre_and_scale(m).alias(m) for m in measures))
    ).scalar()
    z_scores = {
        f"z_{m}": (col(m) - col(f"_scaling.{m}.centre")) / col(f"_scaling.{m}.scale")
        for m in measures
    }
    return (
        readings.withColumn("_scaling", scaling).withColumns(z_scores).drop("_scaling")
    )
