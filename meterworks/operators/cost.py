"""Cost estimates at a flat price per kWh. Fixed charges, tiered rates and taxes are not modelled.

Readings are aggregated per meter, or per meter and day, before being joined to the settings, so
these joins are not skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    col,
    isnotnull,
    isnull,
    posexplode,
    sort_array,
    when,
)

from meterworks.domain import DEFAULT_TARIFF
from meterworks.functions.numeric import as_column, known, round_half_even
from meterworks.operators.consumption import energy_totals, resample

COST_PERIOD_DAYS = {
    "daily_cost": 1,
    "weekly_cost": 7,
    "monthly_cost": 30,
    "yearly_cost": 365,
}
TARIFF_FACTORS = (0.5, 0.75, 1.0, 1.25, 1.5)


def estimate_cost(energy_kwh: Column | str, tariff: Column | str) -> Column:
    """Return energy times tariff, or null if either is negative, to avoid a misleading cost."""
    energy_kwh = as_column(energy_kwh)
    tariff = as_column(tariff)
    return when((energy_kwh >= 0) & (tariff >= 0), energy_kwh * tariff)


def with_tariff(
    meters: DataFrame, settings: DataFrame, default: float = DEFAULT_TARIFF
) -> DataFrame:
    """Add each meter's ``tariff_per_kwh`` from ``settings``, falling back to ``default``."""
    tariffs = settings.select(
        "device_id", known("tariff_per_kwh").alias("tariff_per_kwh")
    )
    return meters.join(tariffs, "device_id", "left").fillna(default, "tariff_per_kwh")


def energy_totals_with_tariff(
    history: DataFrame, settings: DataFrame, default: float = DEFAULT_TARIFF
) -> DataFrame:
    """Return each meter's energy totals and tariff, with a ``refusal`` reason if invalid."""
    rejection_reason = when(col("tariff_per_kwh") < 0, "negative_tariff").when(
        col("total_energy_kwh") < 0, "negative_energy"
    )
    return with_tariff(energy_totals(history), settings, default).withColumn(
        "refusal", rejection_reason
    )


def refused_meters(meters: DataFrame) -> DataFrame:
    """Return the ``energy_totals_with_tariff`` rows that cannot be priced, with the reason."""
    return meters.filter(isnotnull("refusal")).select(
        "device_id", "tariff_per_kwh", "total_energy_kwh", "refusal"
    )


def cost_report(meters: DataFrame) -> DataFrame:
    """Estimate total, daily, weekly, monthly and yearly cost from ``energy_totals_with_tariff``."""
    daily_kwh = col("avg_daily_kwh")
    tariff = col("tariff_per_kwh")
    return meters.filter(isnull("refusal")).select(
        "device_id",
        "tariff_per_kwh",
        "total_energy_kwh",
        "n_days",
        "avg_daily_kwh",
        estimate_cost("total_energy_kwh", tariff).alias("total_cost"),
        *(
            estimate_cost(daily_kwh * days, tariff).alias(name)
            for name, days in COST_PERIOD_DAYS.items()
        ),
    )


def _round_to_cents(amount: Column) -> Column:
    """Round to cents, removing floating-point error first so half cents round deterministically."""
    return round_half_even(round_half_even(amount, 8), 2)


def tariff_sensitivity(
    meters: DataFrame, factors: Sequence[float] = TARIFF_FACTORS
) -> DataFrame:
    """Estimate monthly and yearly cost at each distinct multiple of the tariff.

    ``meters`` is the output of ``energy_totals_with_tariff``.
    """
    rates = array(*(bround(col("tariff_per_kwh") * factor, 2) for factor in factors))
    costs = (
        _round_to_cents(
            col("avg_daily_kwh") * COST_PERIOD_DAYS[name] * col("rate")
        ).alias(name)
        for name in ("monthly_cost", "yearly_cost")
    )
    return (
        meters.filter(isnull("refusal"))
        .select(
            "*", posexplode(sort_array(array_distinct(rates))).alias("index", "rate")
        )
        .select("device_id", (col("index") + 1).alias("position"), "rate", *costs)
    )


def daily_costs(
    history: DataFrame, settings: DataFrame, default: float = DEFAULT_TARIFF
) -> DataFrame:
    """Estimate cost per meter and day. The tariff is applied as is, even if negative."""
    return (
        with_tariff(resample(history, "day"), settings, default)
        .withColumn("estimated_cost", col("energy_kwh") * col("tariff_per_kwh"))
        .drop("tariff_per_kwh")
    )
