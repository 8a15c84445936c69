-- uses: meter_tariffs
SELECT *, total_energy_kwh * tariff_per_kwh AS total_cost,
       avg_daily_kwh * tariff_per_kwh AS daily_cost, 7 * daily_cost AS weekly_cost,
       30 * daily_cost AS monthly_cost, 365 * daily_cost AS yearly_cost
FROM meter_tariffs
WHERE tariff_per_kwh >= 0 AND total_energy_kwh >= 0
