-- uses: stream_ingest_messages
SELECT device_id, ts, message_id, voltage, current_a, power_factor, frequency, active_power, energy
FROM stream_ingest_messages
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY received_at, message_id) = 1
