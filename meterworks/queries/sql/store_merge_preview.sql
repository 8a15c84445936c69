SELECT device_id, count(*) AS n_stored, count(*) - count(ts) AS without_time,
       count(ts) - count(DISTINCT ts) AS repeated,
       count(DISTINCT ts) FILTER (present) AS already_present,
       count(DISTINCT ts) FILTER (present IS NULL) AS added
FROM stored_readings
LEFT JOIN (SELECT device_id, ts, true AS present FROM meter_history) USING (device_id, ts)
GROUP BY device_id
