SELECT device_id, ts, active_power
FROM meter_history
WHERE ts >= '2025-03-03' AND ts < '2025-03-10'
