"""Validate JSON messages and parse them into readings. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from meterworks.domain import (
    DEFAULT_DEVICE,
    DERIVED_MEASURES,
    MEASURES,
    SENSOR_MEASURES,
    WIRE_NAMES,
)
from meterworks.functions.clock import whole_seconds
from meterworks.functions.electrical import (
    implied_power,
    interval_energy,
    is_out_of_range,
)
from meterworks.functions.text import parse_decimal, parse_time
from meterworks.plans.fences import block_filter_pushdown

# Sort key that orders messages by arrival.
ARRIVAL_ORDER = ("received_at", "message_id")

FEED_MODE = "MQTT"

# By default, Spark's JSON reader is more lenient than the JSON standard.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_PAYLOAD_SCHEMA = ", ".join(
    f"`{name}` string" for name in ("device_id", *WIRE_NAMES.values(), "_seal")
)


def _seal() -> Column:
    return xxhash64("payload").cast("string")


def _wrap_with_checksum(prefix: str, separator: str, suffix: str) -> Column:
    """Build JSON text with the payload and its checksum as the elements of an array.

    ``from_json`` ignores trailing content after the first value. The checksum only parses as the
    second of two elements if the payload is exactly one JSON value.
    """
    return concat(lit(prefix), "payload", lit(separator), _seal(), lit(suffix))


def _is_json() -> Column:
    elements = from_json(
        _wrap_with_checksum("[", ',"', '"]'), "array<string>", STRICT_JSON_OPTIONS
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(_seal()))


def _with_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, the known keys' values as strings, or null if the payload is not a JSON object."""
    # Spark keeps parsing after a syntax error inside a field and only reports it in ``_damaged``.
    parsed = from_json(
        _wrap_with_checksum('{"_pair":[', ',{"_seal":"', '"}]}'),
        f"_pair array<struct<{_PAYLOAD_SCHEMA}>>, _damaged string",
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_damaged"},
    )
    pair = col("parsed._pair")
    checksum_matches = (size(pair) == 2) & (get(pair, 1)["_seal"] == _seal())
    fields = when(isnull("parsed._damaged") & checksum_matches, get(pair, 0))
    return messages.withColumn("parsed", parsed).withColumn("fields", fields)


def _parse_numeric_field(key: str) -> Column:
    """Parse a field as a double if it is a number, a boolean or a decimal string."""
    text = col("fields")[key]
    # As strings, true and "true" are identical. Only these rare fields are reparsed as variants.
    variant = from_json("payload", f"`{key}` variant", STRICT_JSON_OPTIONS)[key]
    literal = when(
        schema_of_variant(variant).isin("BOOLEAN", "DOUBLE"), variant.cast("double")
    )
    return when(text.isNotNull(), coalesce(parse_decimal(text), literal))


def _first_validation_error() -> Column:
    """Return a ``[reason, key]`` array for the first failed check, or null if all checks pass."""
    is_not_object = isnull("fields")
    keys = json_object_keys("payload")
    has_value = {m: col("fields")[WIRE_NAMES[m]].isNotNull() for m in MEASURES}
    checks = [
        ("invalid_json", None, is_not_object & ~_is_json()),
        ("not_object", None, is_not_object),
        *(
            ("missing_field", m, ~has_value[m] & ~array_contains(keys, WIRE_NAMES[m]))
            for m in SENSOR_MEASURES
        ),
        *(("not_numeric", m, isnull(m)) for m in SENSOR_MEASURES),
        *(("out_of_range", m, is_out_of_range(m)) for m in SENSOR_MEASURES),
        *(("bad_optional", m, has_value[m] & isnull(m)) for m in DERIVED_MEASURES),
    ]
    return coalesce(
        *(
            when(failed, lit([reason, WIRE_NAMES.get(m)]))
            for reason, m, failed in checks
        )
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return each message with its parsed reading, plus ``reason`` and ``field_name`` if rejected.

    Keys are top-level and case-sensitive; duplicate keys use the last value. Missing optional fields
    are filled in, and supplied values are preserved, even a power of 0. Unparseable timestamps
    become null. Well-formed messages are parsed only once.
    """
    raw_timestamp = col("fields.timestamp")
    power = coalesce("active_power", implied_power())
    output_columns = {
        "reason": col("defect")[0],
        "field_name": col("defect")[1],
        "device_id": coalesce("fields.device_id", lit(DEFAULT_DEVICE)),
        "ts": when(raw_timestamp != "", parse_time(raw_timestamp)).otherwise(
            whole_seconds("received_at")
        ),
        **{m: col(m) for m in SENSOR_MEASURES},
        "active_power": power,
        "energy": coalesce("energy", interval_energy(power)),
    }
    validated_df = (
        block_filter_pushdown(_with_fields(messages), ["fields"])
        .withColumns({m: _parse_numeric_field(WIRE_NAMES[m]) for m in MEASURES})
        .withColumn("defect", _first_validation_error())
        .select(
            *messages.columns,
            *(expr.alias(name) for name, expr in output_columns.items()),
        )
    )
    return block_filter_pushdown(validated_df, list(output_columns))


def select_accepted_readings(validated_df: DataFrame) -> DataFrame:
    """Return the readings from messages that passed validation."""
    return validated_df.filter(isnull("reason")).select(
        "message_id",
        "received_at",
        "device_id",
        "ts",
        *MEASURES,
        lit(FEED_MODE).alias("mode"),
    )


def select_rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return rejected messages with their original payload and first validation error."""
    return validated_df.filter(isnotnull("reason")).select(
        "message_id", "topic", "received_at", "reason", "field_name", "payload"
    )
