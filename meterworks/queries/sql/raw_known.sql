-- The raw readings with null in place of NaN. It is recognised by its text, because DuckDB may
-- answer isnan from Parquet statistics, which leave NaN out.
SELECT row_id, device_id, ts,
       if(voltage::VARCHAR LIKE '%nan', NULL, voltage) AS voltage,
       if(current_a::VARCHAR LIKE '%nan', NULL, current_a) AS current_a,
       if(power_factor::VARCHAR LIKE '%nan', NULL, power_factor) AS power_factor,
       if(frequency::VARCHAR LIKE '%nan', NULL, frequency) AS frequency,
       if(active_power::VARCHAR LIKE '%nan', NULL, active_power) AS active_power,
       if(energy::VARCHAR LIKE '%nan', NULL, energy) AS energy
FROM raw_readings
