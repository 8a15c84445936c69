"""Split feature rows into training and test sets."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from meterworks.domain import SEED, SPLIT_DATE
from meterworks.functions.clock import TimestampLike, timestamp_literal
from meterworks.functions.numeric import lot
from meterworks.operators.features import TARGET, WARM_UP_ROWS, features_with_position
from meterworks.plans.segments import Segments
from meterworks.plans.series import with_row_number
from meterworks.plans.workspace import checkpoint

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 80


class Split(NamedTuple):
    """Feature rows labelled by ``side``, and whether the positional fallback was used."""

    rows: DataFrame
    used_fallback: bool = False

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(col("side") == TRAIN).drop("side")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(col("side") == TEST).drop("side")

    def describe(self) -> DataFrame:
        """Return the row count, meter count, time range and mean load of each non-empty set."""
        return self.rows.groupBy("side").agg(
            count("*").alias("n_rows"),
            count_distinct("device_id").alias("n_meters"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg(TARGET).alias("mean_power_w"),
            lit(self.used_fallback).alias("used_fallback"),
        )


def _split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def _in_train_fraction() -> Column:
    """Check whether ``position`` falls within the training fraction.

    Uses integer arithmetic because 0.8 * n in doubles can fall just below a whole number.
    """
    return col("position") * 100 <= col("n") * TRAIN_PERCENT


def with_positional_split(df: DataFrame, order: Column | None = None) -> DataFrame:
    """Add a fleet-wide ``position`` (by default by time, then meter) and the 80/20 ``side`` label.

    ``df`` is scanned several times.
    """
    order = struct("ts", "device_id") if order is None else order
    ranked_df = with_row_number(df, Segments.of(df, [], order), {"n": lit(1)})
    return ranked_df.withColumn("side", _split_label(_in_train_fraction())).drop("n")


def _split_in_order(df: DataFrame, order: Column) -> DataFrame:
    """Rank only the key columns to find the training cutoff, then compare the wide rows to it."""
    ranked_df = with_positional_split(checkpoint(df.select("device_id", "ts")), order)
    cutoff_df = checkpoint(
        ranked_df.filter(col("side") == TRAIN).agg(F.max(order).alias("last"))
    )
    return df.withColumn("side", _split_label(order <= cutoff_df.scalar()))


def split_by_position(df: DataFrame) -> Split:
    """Assign the earliest 80% of rows to the training set and the rest to the test set."""
    return Split(_split_in_order(df, struct("ts", "device_id")))


def split_randomly(df: DataFrame, seed: int = SEED) -> Split:
    """Hold out a random 20%. Models then train on future data, so use only to show leakage."""
    random_key = lot("device_id", "ts", seed=seed).alias("lot")
    return Split(_split_in_order(df, struct(random_key, "ts", "device_id")))


def split_chronologically(
    df: DataFrame,
    history: DataFrame | None = None,
    split_date: TimestampLike = SPLIT_DATE,
) -> Split:
    """Assign rows before ``split_date`` to the training set and the rest to the test set.

    Falls back to ``split_by_position`` if either set is empty. If ``df`` holds all feature rows of
    ``history``, pass ``history`` to check this from reading counts without computing the features.
    """
    before_split = col("ts") < timestamp_literal(split_date)
    if history is None:
        flags_df = df.select(before_split.alias(TRAIN), (~before_split).alias(TEST))
    else:
        flags_df = history.groupBy("device_id").agg(
            (count_if(before_split) > WARM_UP_ROWS).alias(TRAIN),
            ((count("*") > WARM_UP_ROWS) & bool_or(~before_split)).alias(TEST),
        )
    if flags_df.agg(bool_or(TRAIN) & bool_or(TEST)).first()[0]:
        return Split(df.withColumn("side", _split_label(before_split)))
    log.warning(
        "The split date %s leaves a side empty. Splitting by position.", split_date
    )
    return Split(split_by_position(df).rows, used_fallback=True)


def features_split_per_meter(
    history: DataFrame, split_date: TimestampLike = SPLIT_DATE
) -> DataFrame:
    """Build feature rows and split each meter by the same rule as ``split_chronologically``.

    Reuses the shuffle of the lag features. Adds ``side``, ``used_fallback`` and the meter's feature
    row count ``n``. Meters with fewer than two feature rows cannot be split and are dropped.
    """
    before_split = col("ts") < timestamp_literal(split_date)
    needs_fallback = (col("n_early") == 0) | (col("n_early") == col("n"))
    return (
        features_with_position(
            history, {"n": lit(1), "n_early": before_split.cast("int")}
        )
        .filter(col("n") >= 2)
        .withColumn("used_fallback", needs_fallback)
        .withColumn(
            "side",
            _split_label(
                when(needs_fallback, _in_train_fraction()).otherwise(before_split)
            ),
        )
        .drop("position", "n_early")
    )
