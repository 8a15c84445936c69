"""Exact quantiles for groups of any size, linearly interpolated at zero-based rank q * (n - 1).

Spark's ``percentile`` collects all distinct values of a group in one task, so it is only used for
groups that are known to be small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    isnotnull,
    isnull,
    lit,
    percentile,
    when,
)

from meterworks.plans.segments import SEGMENT, Segments
from meterworks.plans.spreading import split_by_group_size


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: dict[str, float]
) -> DataFrame:
    """Compute exact quantiles of ``column`` per group.

    Returns one row per group with a non-null value, and one column per entry of ``fractions``.
    Equal values are counted before the shuffle. High-cardinality groups are split into value
    ranges, and only the ranges that contain a target rank are shuffled and sorted.
    """
    if not all(0.0 <= q <= 1.0 for q in fractions.values()):
        raise ValueError(f"Quantiles must lie between 0 and 1: {fractions}")
    values_df = df.select(*keys, column).filter(isnotnull(column))
    segments = Segments.of(values_df, keys, column)
    ranks = {name: (col("_total") - 1) * q for name, q in fractions.items()}
    segment_total = F.sum("count").over(Window.partitionBy(*segments.parts))
    cumulative_count = coalesce("_before", lit(0)) + F.sum("count").over(
        segments.window
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col(column)))

    def interpolate(rank: Column) -> Column:
        low_rank, high_rank = floor(rank), ceil(rank)
        low = value_at_rank(low_rank)
        high = value_at_rank(high_rank)
        return when(low == high, low).otherwise(
            (high_rank - rank) * low + (rank - low_rank) * high
        )

    return (
        _filter_to_rank_ranges(values_df, segments, list(ranks.values()))
        .groupBy(*segments.parts, "_before", "_total", column)
        .count()
        .withColumns(
            {"_through": cumulative_count, "_total": coalesce("_total", segment_total)}
        )
        .groupBy(*keys, "_total")
        .agg(*(interpolate(rank).alias(name) for name, rank in ranks.items()))
        .drop("_total")
    )


def _filter_to_rank_ranges(
    df: DataFrame, segments: Segments, ranks: list[Column]
) -> DataFrame:
    """Keep unsegmented groups, plus the segments near a target rank with their extents attached."""
    if not segments.any_cut:
        null_bigint = lit(None).cast("bigint")
        return segments.assign(df).withColumns(
            {"_before": null_bigint, "_total": null_bigint}
        )
    lower_bound = col("_before") - 1
    upper_bound = col("_before") + col("_rows")
    contains_rank = exists(
        array(*ranks), lambda rank: (rank > lower_bound) & (rank < upper_bound)
    )
    target_extents = segments.extents(df).filter(contains_rank)
    return segments.attach(df, target_extents).filter(
        isnull(SEGMENT) | isnotnull("_total")
    )


def with_quantile(
    df: DataFrame, key: str, column: str, output_col: str, fraction: float
) -> DataFrame:
    """Add each group's quantile of ``column`` to its rows. ``column`` must not contain nulls.

    Regular groups need one shuffle. Quantiles of the few skewed groups are broadcast-joined.
    """
    group_quantile = percentile(column, fraction).over(Window.partitionBy(key))
    regular_df, skewed_df = split_by_group_size(df, key)
    if skewed_df is None:
        return df.withColumn(output_col, group_quantile)
    quantiles_df = exact_quantiles(skewed_df, [key], column, {output_col: fraction})
    return regular_df.withColumn(output_col, group_quantile).unionByName(
        df.join(broadcast(quantiles_df), key)
    )
