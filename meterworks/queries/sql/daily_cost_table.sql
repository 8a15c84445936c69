-- uses: daily_consumption
-- uses: meter_tariffs
SELECT daily_consumption.*, energy_kwh * tariff_per_kwh AS estimated_cost
FROM daily_consumption JOIN meter_tariffs USING (device_id)
