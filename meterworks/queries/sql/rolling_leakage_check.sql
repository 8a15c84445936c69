-- uses: lag_rolling_features
SELECT device_id, ts, active_power, (lag_1 + lag_2 + lag_3) / 3 AS past_mean,
       (active_power + lag_1 + lag_2) / 3 AS leaky_mean, (active_power - lag_3) / 3 AS leak
FROM lag_rolling_features
WHERE lag_3 IS NOT NULL
