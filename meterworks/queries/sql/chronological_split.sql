-- uses: positional_split
SELECT CASE WHEN fallback THEN by_position WHEN ts < '2025-09-01' THEN 'train' ELSE 'test' END
           AS side,
       count(*) AS n_rows, count(DISTINCT device_id) AS n_meters, min(ts) AS first_ts,
       max(ts) AS last_ts, avg(active_power) AS mean_power_w, fallback AS used_fallback
FROM (
    SELECT device_id, ts, active_power, side AS by_position,
           min(ts) OVER () >= '2025-09-01' OR max(ts) OVER () < '2025-09-01' AS fallback
    FROM training_features JOIN positional_split USING (device_id, ts)
)
GROUP BY ALL
