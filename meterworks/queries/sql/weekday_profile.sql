SELECT device_id, (isodow(ts) - 1)::INT AS day_of_week, strftime(ts, '%a') AS day_name,
       avg(active_power) AS avg_power_w
FROM meter_history
GROUP BY ALL
