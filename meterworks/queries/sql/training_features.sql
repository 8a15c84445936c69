-- uses: lag_rolling_features
SELECT device_id, ts, active_power,
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
       (isodow(ts) - 1)::INT AS day_of_week, (isodow(ts) >= 6)::INT AS is_weekend,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
       lag_1, lag_2, lag_3, lag_24, rolling_mean_3, rolling_std_3, rolling_mean_24, rolling_std_24
FROM lag_rolling_features
WHERE lag_24 IS NOT NULL
