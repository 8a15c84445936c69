-- Each meter's energy totals with the tariff that applies to it.
SELECT device_id,
       if(tariff_per_kwh::VARCHAR NOT LIKE '%nan', tariff_per_kwh, 8) AS tariff_per_kwh,
       total_energy_kwh, n_days, total_energy_kwh / n_days AS avg_daily_kwh
FROM (
    SELECT device_id, sum(energy) AS total_energy_kwh, count(DISTINCT ts::DATE) AS n_days
    FROM meter_history GROUP BY ALL
)
LEFT JOIN meter_settings USING (device_id)
