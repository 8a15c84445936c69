WITH added AS (
    SELECT device_id, ts, greatest(180, least(270, voltage)) AS voltage,
           greatest(0, least(40, current_a)) AS current_a,
           greatest(0.3, least(1, power_factor)) AS power_factor,
           greatest(47, least(53, frequency)) AS frequency
    FROM stored_readings ANTI JOIN meter_history USING (device_id, ts)
    WHERE ts IS NOT NULL
    QUALIFY reading_id = min(reading_id) OVER (PARTITION BY device_id, ts)
)
SELECT *, 'history' AS origin FROM meter_history
UNION ALL
SELECT *, round_even(voltage * current_a * power_factor * 100, 0) / 100 AS active_power,
       round_even(active_power / 1000 * 1e5, 0) / 1e5 AS energy, 'store'
FROM added
