"""Join a lookup table to a DataFrame whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

BROADCAST_BYTES_SETTING = "spark.meterworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys with at least this fraction of the rows are hot, so there are at most 1 / HOT_KEY_FRACTION.
HOT_KEY_FRACTION = 0.001
SALT_BUCKETS = 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table or model that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df``, which has one row per ``key``, to ``df`` (left, inner, semi or anti).

    The size of ``lookup_df`` is estimated first, so it should be cheap to scan twice. If it is
    small, it is broadcast. Otherwise both sides are shuffled, and hot keys are salted with a hash
    of ``salt_columns`` to distribute their rows across tasks.
    """
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), key, how)

    hot_keys = df.stat.freqItems([key], HOT_KEY_FRACTION).first()[0]
    is_hot = col(key).isin(hot_keys)
    salt = when(is_hot, pmod(F.hash(*salt_columns), SALT_BUCKETS)).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0))
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", explode(all_salts)), [key, "_salt"], how)
        .drop("_salt")
    )
