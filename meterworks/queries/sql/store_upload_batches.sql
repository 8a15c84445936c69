-- uses: uploads_known
SELECT upload_id, batch_id, coalesce(device_id, 'ENERGY_NODE_01') AS device_id,
       coalesce(ts, date_trunc('second', sent_at)) AS ts, voltage, current_a, power_factor,
       frequency, watts AS active_power, coalesce(energy, watts / 1000) AS energy, anomaly_status
FROM (
    SELECT *, coalesce(nullif(active_power, 0), voltage * current_a * power_factor) AS watts
    FROM uploads_known
)
QUALIFY bool_and(voltage + current_a + power_factor + frequency IS NOT NULL)
    OVER (PARTITION BY batch_id)
