-- uses: training_features
WITH means AS (
    SELECT device_id, avg(active_power) AS train_mean
    FROM training_features WHERE ts < '2025-09-01' GROUP BY ALL
), errors AS (
    SELECT device_id, unnest(['persistence', 'seasonal_naive', 'train_mean']) AS baseline,
           unnest([lag_1, lag_24, train_mean]) - active_power AS miss
    FROM training_features LEFT JOIN means USING (device_id)
    WHERE ts >= '2025-09-01'
)
SELECT device_id, baseline, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
