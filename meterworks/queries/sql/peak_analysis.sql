-- uses: hourly_profile
WITH busiest AS (
    SELECT device_id, min(hour_of_day) AS top_hour, arg_min(avg_power_w, hour_of_day) AS top_mean
    FROM (SELECT *, max(avg_power_w) OVER (PARTITION BY device_id) AS most FROM hourly_profile)
    WHERE avg_power_w >= most - 1e-9 * abs(most)
    GROUP BY ALL
)
SELECT device_id, max(active_power) AS max_load_w, avg(active_power) AS avg_load_w,
       min(active_power) AS min_load_w, first(ts ORDER BY active_power DESC, ts) AS peak_ts,
       max(top_hour) AS peak_hour, max(top_mean) AS peak_hour_avg_power_w,
       CASE WHEN max_load_w = 0 THEN 0 ELSE avg_load_w / max_load_w END AS load_factor
FROM meter_history JOIN busiest USING (device_id)
GROUP BY device_id
