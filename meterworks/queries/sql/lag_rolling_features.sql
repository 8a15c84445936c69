SELECT device_id, ts, active_power,
       lag(active_power, 1) OVER series AS lag_1, lag(active_power, 2) OVER series AS lag_2,
       lag(active_power, 3) OVER series AS lag_3, lag(active_power, 24) OVER series AS lag_24,
       CASE WHEN count(*) OVER last_3 = 3 THEN avg(active_power) OVER last_3 END AS rolling_mean_3,
       CASE WHEN count(*) OVER last_3 = 3 THEN stddev_samp(active_power) OVER last_3 END
           AS rolling_std_3,
       CASE WHEN count(*) OVER last_24 = 24 THEN avg(active_power) OVER last_24 END
           AS rolling_mean_24,
       CASE WHEN count(*) OVER last_24 = 24 THEN stddev_samp(active_power) OVER last_24 END
           AS rolling_std_24
FROM meter_history
WINDOW series AS (PARTITION BY device_id ORDER BY ts),
       last_3 AS (PARTITION BY device_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       last_24 AS (PARTITION BY device_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
