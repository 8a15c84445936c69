-- uses: stream_ingest_messages
SELECT device_id, date_trunc('hour', ts) AS hour_start, sum(energy) AS energy_kwh,
       avg(active_power) AS avg_power_w, max(active_power) AS max_power_w, count(*) AS samples
FROM stream_ingest_messages
WHERE ts IS NOT NULL
GROUP BY ALL
