-- uses: checked_messages
SELECT message_id, received_at, coalesce(texts['device_id'], 'ENERGY_NODE_01') AS device_id,
       CASE WHEN coalesce(texts['timestamp'], '') = '' THEN date_trunc('second', received_at)
            WHEN regexp_full_match(texts['timestamp'],
                                   '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(texts['timestamp'] AS TIMESTAMP) END AS ts,
       numbers['voltage'] AS voltage, numbers['current'] AS current_a,
       numbers['power_factor'] AS power_factor, numbers['frequency'] AS frequency,
       coalesce(numbers['active_power'], voltage * current_a * power_factor) AS active_power,
       coalesce(numbers['energy'], active_power / 1000) AS energy, 'MQTT' AS mode
FROM checked_messages
WHERE reason IS NULL
