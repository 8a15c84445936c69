SELECT device_id, status, count(*) AS n_readings,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS percentage,
       avg(active_power) AS mean_power_w
FROM (
    SELECT *, CASE WHEN anomaly_status IN ('ANOMALY', 'NORMAL') THEN anomaly_status
                   ELSE 'NOT SCORED' END AS status
    FROM stored_readings
)
GROUP BY device_id, status
