"""Rules for ingesting readings into the live store and merging them into the processed dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    when,
)

from meterworks.domain import DEFAULT_DEVICE, READING_COLUMNS, SENSOR_MEASURES
from meterworks.functions.clock import whole_seconds
from meterworks.functions.electrical import implied_power, interval_energy
from meterworks.operators.cleaning import (
    clip_to_valid_ranges,
    deduplicate_readings,
    recompute_power,
    normalize_nulls,
)


def incomplete_batches(uploads: DataFrame) -> DataFrame:
    """Return the batches with any missing sensor value, along with the affected fields."""
    null_checks = {m: isnull(m) for m in SENSOR_MEASURES}
    fields = array(*(when(bool_or(is_null), m) for m, is_null in null_checks.items()))
    return (
        normalize_nulls(uploads)
        .filter(greatest(*null_checks.values()))
        .groupBy("batch_id")
        .agg(
            count("*").alias("incomplete_rows"),
            array_compact(fields).alias("missing_fields"),
        )
    )


def with_upload_defaults(uploads: DataFrame) -> DataFrame:
    """Fill in defaults for a missing device ID, timestamp, power or energy.

    Uploaders send 0 for missing power, so that is replaced too. Zero energy is preserved.
    """
    return (
        normalize_nulls(uploads)
        .withColumns(
            {
                "device_id": coalesce("device_id", lit(DEFAULT_DEVICE)),
                "ts": coalesce("ts", whole_seconds("sent_at")),
                "active_power": coalesce(nullifzero("active_power"), implied_power()),
            }
        )
        .withColumn("energy", coalesce("energy", interval_energy("active_power")))
    )


def merge_candidates(
    history: DataFrame, stored: DataFrame, order_by: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Keep the first stored reading per meter and timestamp, adding ``copies`` and ``is_present``.

    ``origin`` is ``feed`` if the reading has a ``message_id``, and ``store`` otherwise.
    """
    existing_keys = history.select("device_id", "ts", lit(True).alias("is_present"))
    is_streamed = (
        isnotnull("message_id") if "message_id" in stored.columns else lit(False)
    )
    readings = stored.select(*order_by, *READING_COLUMNS, is_streamed.alias("streamed"))
    origin = when(col("streamed"), "feed").otherwise("store")
    deduplicated = deduplicate_readings(readings, order_by).withColumn("origin", origin)
    return deduplicated.join(existing_keys, ["device_id", "ts"], "left").fillna(
        False, "is_present"
    )


def select_new_readings(candidates: DataFrame) -> DataFrame:
    """Clean and return the candidates not already in the history, with their ``origin``."""
    cleaned = recompute_power(
        clip_to_valid_ranges(candidates.filter(~col("is_present")))
    )
    return cleaned.select(*READING_COLUMNS, "origin")


def merge_report(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each meter's stored rows by merge outcome. The four counts sum to ``n_stored``."""
    input_counts = stored.groupBy("device_id").agg(
        count("*").alias("n_stored"), count_if(isnull("ts")).alias("without_time")
    )
    outcome_counts = candidates.groupBy("device_id").agg(
        F.sum(col("copies") - 1).alias("repeated"),
        count_if("is_present").alias("already_present"),
        count_if(~col("is_present")).alias("added"),
    )
    return input_counts.join(outcome_counts, "device_id", "left").fillna(0)
