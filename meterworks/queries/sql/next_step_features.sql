SELECT device_id, ts, hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
       (isodow(ts) - 1)::INT AS day_of_week, (isodow(ts) >= 6)::INT AS is_weekend,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
       loads[1] AS lag_1, loads[2] AS lag_2, loads[3] AS lag_3, loads[24] AS lag_24,
       list_avg(loads[1:3]) AS rolling_mean_3, list_stddev_samp(loads[1:3]) AS rolling_std_3,
       list_avg(loads[1:24]) AS rolling_mean_24, list_stddev_samp(loads[1:24]) AS rolling_std_24
FROM (
    SELECT device_id, max(ts) + INTERVAL 1 HOUR AS ts,
           list(active_power ORDER BY meter_history.ts DESC) AS loads
    FROM meter_history GROUP BY device_id HAVING count(*) >= 24
)
