SELECT device_id, ts::DATE AS reading_date, sum(energy) AS energy_kwh,
       avg(active_power) AS avg_power_w, max(active_power) AS max_power_w, count(*) AS samples
FROM meter_history
GROUP BY ALL
