-- One row per raw reading and measure, with the measure's band.
-- uses: raw_known
-- uses: bands
SELECT *
FROM (
    SELECT row_id, device_id, ts,
           unnest(['voltage', 'current_a', 'power_factor', 'frequency', 'active_power',
                   'energy']) AS measure,
           unnest([voltage, current_a, power_factor, frequency, active_power, energy]) AS x
    FROM raw_known
)
JOIN bands USING (measure)
