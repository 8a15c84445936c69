SELECT device_id, hour(ts)::INT AS hour_of_day, avg(active_power) AS avg_power_w,
       avg(energy) AS avg_energy_kwh
FROM meter_history
GROUP BY ALL
