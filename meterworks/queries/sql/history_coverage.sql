SELECT device_id, count(*) AS n_readings, least(count(*), 24) AS warm_up_rows,
       greatest(count(*) - 24, 0) AS feature_rows, count(*) >= 24 AS can_forecast,
       count(*) >= 26 AS can_train_alone
FROM meter_history
GROUP BY device_id
