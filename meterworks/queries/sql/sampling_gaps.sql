SELECT device_id, step_seconds, count(*) AS n_steps, min(ts) AS first_ts,
       step_seconds = 3600 AS is_regular
FROM (
    SELECT device_id, ts,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device_id ORDER BY ts)) // 1000000
               AS step_seconds
    FROM meter_history
)
WHERE step_seconds IS NOT NULL
GROUP BY device_id, step_seconds
