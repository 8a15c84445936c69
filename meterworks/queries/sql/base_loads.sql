-- Each reading with its meter's base load.
SELECT meter_history.*,
       if(base_load_w::VARCHAR !~ '-?(nan|inf)' AND base_load_w > 0, base_load_w, 900) AS base
FROM meter_history LEFT JOIN meter_settings USING (device_id)
