SELECT reading_id, device_id, ts,
       round_even(voltage * 1e2, 0) / 1e2 AS voltage,
       round_even(current_a * 1e3, 0) / 1e3 AS current_a,
       round_even(power_factor * 1e3, 0) / 1e3 AS power_factor,
       round_even(frequency * 1e3, 0) / 1e3 AS frequency,
       round_even(active_power * 1e2, 0) / 1e2 AS active_power,
       round_even(energy * 1e5, 0) / 1e5 AS energy
FROM stored_readings
