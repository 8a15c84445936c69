"""Optimizer barriers that stop Catalyst from recomputing expensive columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def block_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows with filter pushdown blocked for ``columns``.

    To push a filter below a projection, Catalyst inlines the projection's expressions into it,
    once per reference. It cannot do that with the output of a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline_outer(array(struct(*columns)))).select(
        *df.columns
    )
