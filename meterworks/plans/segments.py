"""Skew-tolerant ordered windows over groups of any size.

A window partitioned by meter puts all of a meter's rows in one task, and a single id may account
for a third of the fleet. ``Segments`` splits such a group into contiguous ranges of similar size,
so that windows run per ``(group, segment)``. Data needed from outside a segment comes either from
copies of the preceding rows or from a small table with one row per segment.

Segment boundaries (cuts) are sampled, but they only affect partitioning, so results are always
exact. Regular groups are never segmented, and if no group is, the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from meterworks.functions.numeric import as_column, lot
from meterworks.plans.fences import block_filter_pushdown

SEGMENT = "_segment"
OVERLAP = "_lead_in"

SEGMENT_ROWS_SETTING = "spark.meterworks.segmentRows"
DEFAULT_SEGMENT_ROWS = 32_768

# Bounds everything this module collects or broadcasts. Segments grow with the table so that at most
# half this many boundaries are expected; at that size, sampling varies their count by under 1%.
MAX_CUTS = 131_072
SAMPLES_PER_SEGMENT = 256


def segment_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of rows per segment for a table of ``n_rows`` rows."""
    configured_rows = int(
        spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )
    return max(configured_rows, 2 * n_rows // MAX_CUTS + 1)


def _bisect_step(count_col: str, array_col: str, step: int) -> Column:
    """Advance a binary search by ``step`` if the next ``step`` array values are <= ``_order``."""
    return expr(
        f"{count_col} + IF(get({array_col}, {count_col} + {step - 1}) <= _order, {step}, 0)"
    )


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for the large groups of a table.

    ``cuts`` has one row per segmented group, or is None if there are none. Its sorted ``_starts``
    array holds the first value of each segment after the first. For each of these, ``_lead_ins``
    holds the start of an overlap that is long enough to cover the window's lookback.
    """

    keys: tuple[str, ...]
    order: Column
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def uncut(cls, keys: Sequence[str], order: Column | str) -> "Segments":
        """Create an instance with no boundaries, for groups that are known to be small."""
        return cls(tuple(keys), as_column(order))

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Column | str, lookback: int = 0
    ) -> "Segments":
        """Choose boundaries for ``df`` using a count and one scan of its key and order columns.

        Rows with equal ``order`` share a segment, so deduplicate or aggregate them before applying
        a window.
        """
        spark = df.sparkSession
        keys = tuple(keys)
        order = as_column(order)
        n_rows = df.count()
        segment_size = segment_rows(spark, n_rows)
        if n_rows <= segment_size:
            return cls(keys, order)

        stride = min(SAMPLES_PER_SEGMENT, segment_size)
        samples_df = (
            df.filter(
                order.isNotNull() & (lot(*keys, order, seed=0) < stride / segment_size)
            )
            .select(*keys, order.alias("start"))
            .distinct()
        )
        # Each sample is an input row, so a lag of n samples spans at least n rows.
        window = Window.partitionBy(*keys).orderBy("start")
        sample_index = col("earlier")
        boundaries_df = (
            samples_df.withColumn("earlier", row_number().over(window) - 1)
            .withColumn("lead_in", lag("start", lookback).over(window))
            .filter(
                (sample_index >= max(stride, lookback)) & (sample_index % stride == 0)
            )
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct("start", "lead_in"))).alias("cut"))
            .filter(size("cut") > 0)
            .selectExpr(*keys, "cut.start AS _starts", "cut.lead_in AS _lead_ins")
        )
        arrow_table = boundaries_df.toArrow()
        if arrow_table.num_rows == 0:
            return cls(keys, order)
        max_boundaries = max(len(starts) for starts in arrow_table["_starts"])
        return cls(
            keys,
            order,
            spark.createDataFrame(arrow_table, boundaries_df.schema),
            max_boundaries,
        )

    @property
    def any_cut(self) -> bool:
        """Whether any group is segmented because it is too large for one task."""
        return self.cuts is not None

    @property
    def parts(self) -> list[str]:
        """The partition columns that identify a segment."""
        return [*self.keys, SEGMENT]

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of one segment."""
        return Window.partitionBy(*self.parts).orderBy(self.order)

    @property
    def across(self) -> WindowSpec:
        """The ordered window over a group's segments, for tables with one row per segment."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's segment number, which is null in unsegmented groups."""
        if SEGMENT in df.columns:
            return df
        if not self.any_cut:
            return df.withColumn(SEGMENT, lit(None).cast("int"))
        return self._locate(df, {SEGMENT: "_starts"})

    def look_back(self, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add ``columns``: expressions over ``window`` that look back at most ``lookback`` rows."""
        return (
            self.with_lead_ins(df)
            .withColumns(columns)
            .filter(~col(OVERLAP))
            .drop(OVERLAP)
        )

    def with_lead_ins(self, df: DataFrame) -> DataFrame:
        """Assign segments and copy each segment's lookback rows into it, flagged by ``OVERLAP``."""
        if not self.any_cut:
            return self.assign(df).withColumn(OVERLAP, lit(False))
        return (
            self._locate(df, {"_home": "_starts", "_reach": "_lead_ins"})
            .withColumn(SEGMENT, explode_outer(sequence("_home", "_reach")))
            .withColumn(OVERLAP, ~col(SEGMENT).eqNullSafe(col("_home")))
            .drop("_home", "_reach")
        )

    def extents(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate segmented groups to one row per segment, at most ``2 * MAX_CUTS`` rows in all.

        ``_rows`` is the row count of the segment, ``_before`` that of the group's preceding
        segments, and ``_total`` that of the whole group.
        """
        group_window = self.across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self.assign(df)
            .filter(col(SEGMENT).isNotNull())
            .groupBy(*self.parts)
            .agg(count("*").alias("_rows"), *aggregates)
            .withColumns(
                {
                    "_before": F.sum("_rows").over(self.across) - col("_rows"),
                    "_total": F.sum("_rows").over(group_window),
                }
            )
        )

    def attach(self, df: DataFrame, extents: DataFrame) -> DataFrame:
        """Broadcast-join a table derived from ``extents`` back to the rows, avoiding a shuffle."""
        return self.assign(df).join(broadcast(extents), self.parts, "left")

    def _locate(self, df: DataFrame, searches: dict[str, str]) -> DataFrame:
        """For each ``name: array``, count array values <= the row's ``order`` by binary search."""
        if self.keys:
            search_df = df.join(broadcast(self.cuts), list(self.keys), "left")
        else:
            search_df = df.withColumns(
                {array: self.cuts.select(array).scalar() for array in searches.values()}
            )
        search_df = search_df.withColumns(
            {"_order": self.order}
            | {
                name: when(col(array).isNotNull(), 0)
                for name, array in searches.items()
            }
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            search_df = search_df.withColumns(
                {
                    name: _bisect_step(name, array, 2**bit)
                    for name, array in searches.items()
                }
            )
        return block_filter_pushdown(
            search_df.select(*df.columns, *searches), list(searches)
        )
