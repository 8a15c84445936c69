-- uses: raw_known
SELECT device_id, date_trunc('hour', ts) AS hour_start, coalesce(sum(energy), 0) AS energy_kwh,
       avg(active_power) AS avg_power_w, max(active_power) AS max_power_w,
       count(active_power) AS samples
FROM raw_known
WHERE ts IS NOT NULL
GROUP BY ALL
HAVING samples > 0
