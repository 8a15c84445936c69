SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY ts))::INT AS position,
       ts, active_power
FROM (
    SELECT * FROM meter_history
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) <= 336
)
