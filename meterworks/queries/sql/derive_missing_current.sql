-- uses: raw_known
SELECT row_id, device_id, ts, coalesce(current_a, derived) AS current_a,
       readings.current_a IS NULL AND derived IS NOT NULL AS is_derived
FROM (
    SELECT *,
           round_even(active_power / nullif(voltage * power_factor, 0) * 1000, 0) / 1000 AS derived
    FROM raw_known
) AS readings
