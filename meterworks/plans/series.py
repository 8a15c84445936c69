"""Row numbers, nearest non-null values and top-N rows within ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from meterworks.plans.segments import SEGMENT, Segments
from meterworks.plans.spreading import FAN_IN, estimate_scan_partitions


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_row_number(
    df: DataFrame, segments: Segments, totals: dict[str, Column] | None = None
) -> DataFrame:
    """Add ``position``, a gapless 1-based row number per group, and group sums of ``totals``."""
    sums = {name: F.sum(value) for name, value in (totals or {}).items()}
    numbered_df = segments.assign(df).withColumns(
        {"position": row_number().over(segments.window).cast("bigint")}
        | {
            name: total.over(_unbounded_frame(segments.window))
            for name, total in sums.items()
        }
    )
    if not segments.any_cut:
        return numbered_df.drop(SEGMENT)

    group_sums = (
        F.sum(name).over(_unbounded_frame(segments.across)).alias(name) for name in sums
    )
    extents = segments.extents(df, *(total.alias(name) for name, total in sums.items()))
    group_stats_df = extents.select(
        *segments.parts, struct("_before", *group_sums).alias("_group")
    )
    return (
        segments.attach(numbered_df, group_stats_df)
        .withColumns(
            {"position": col("position") + coalesce("_group._before", lit(0))}
            | {name: coalesce(f"_group.{name}", name) for name in sums}
        )
        .select(*numbered_df.drop(SEGMENT).columns)
    )


def _nearest_non_null(direction: str, column: str, window: WindowSpec) -> Column:
    """Return the nearest non-null value using ``lag`` or ``lead``.

    An unbounded-following frame would take quadratic time.
    """
    return expr(f"{direction}({column}) IGNORE NULLS").over(window)


def _point(position: Column, value: Column) -> Column:
    return when(
        value.isNotNull(), struct(position.alias("position"), value.alias("value"))
    )


def _shift_point(point: Column, offset: Column) -> Column:
    return _point(point["position"] + offset, point["value"])


def with_non_null_neighbours(
    df: DataFrame, segments: Segments, columns: Sequence[str]
) -> DataFrame:
    """Add the nearest non-null values at any distance as ``<column>_before``/``<column>_after``.

    Each is a struct of ``value`` and ``position``, or null. These positions and the row's own
    ``_position`` are relative to the start of the row's segment, so differences are row distances.
    """
    points_df = (
        segments.assign(df)
        .withColumn("_position", row_number().over(segments.window).cast("bigint"))
        .withColumns({f"_{c}": _point(col("_position"), col(c)) for c in columns})
    )
    neighbours = {
        f"{c}_{suffix}": _nearest_non_null(direction, f"_{c}", segments.window)
        for c in columns
        for suffix, direction in (("before", "lag"), ("after", "lead"))
    }
    neighbours_df = points_df.withColumns(neighbours)
    if segments.any_cut:
        neighbours_df = segments.attach(
            neighbours_df, _cross_segment_neighbours(points_df, segments, columns)
        ).withColumns({name: coalesce(name, f"_{name}") for name in neighbours})
    return neighbours_df.select(*df.columns, "_position", *neighbours)


def _cross_segment_neighbours(
    df: DataFrame, segments: Segments, columns: Sequence[str]
) -> DataFrame:
    """For each segment, find the nearest non-null points in preceding and following segments."""
    endpoints = {f"_{c}_before": ("lag", F.max(f"_{c}")) for c in columns}
    endpoints |= {f"_{c}_after": ("lead", F.min(f"_{c}")) for c in columns}
    offset = col("_before")
    return (
        segments.extents(
            df, *(endpoint.alias(name) for name, (_, endpoint) in endpoints.items())
        )
        .withColumns({name: _shift_point(col(name), offset) for name in endpoints})
        .withColumns(
            {
                name: _nearest_non_null(direction, name, segments.across)
                for name, (direction, _) in endpoints.items()
            }
        )
        .select(
            *segments.parts,
            *(_shift_point(col(name), -offset).alias(name) for name in endpoints),
        )
    )


def first_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, using the input's existing partitions.

    Each partition is first limited to ``n`` rows per group, which Spark does automatically below
    ``windowGroupLimitThreshold``. If there are more partitions than one task should merge, the
    partial results are merged in two stages.
    """
    if n < 1:
        raise ValueError(f"At least one row must be kept, not {n}.")

    def take_top_n(input_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys, *extra_keys).orderBy(*order))
        return (
            input_df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")
        )

    candidates_df = df.withColumn("_share", spark_partition_id())
    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates_df = take_top_n(candidates_df, "_share")
    if estimate_scan_partitions(df) > FAN_IN:
        candidates_df = take_top_n(candidates_df, col("_share") % FAN_IN)
    return take_top_n(candidates_df.drop("_share"))


def last_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group."""
    return first_rows_per_group(df, keys, [desc(name) for name in order], n)
