-- uses: stream_ingest_messages
SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY received_at, message_id))::INT
           AS position,
       message_id, ts, active_power, energy
FROM (
    SELECT * FROM stream_ingest_messages
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY received_at DESC, message_id DESC)
        <= 200
)
