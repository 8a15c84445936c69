SELECT count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(energy), 0) AS total_energy_kwh, avg(active_power) AS avg_power_w,
       max(active_power) AS max_power_w, min(active_power) AS min_power_w,
       avg(voltage) AS avg_voltage, avg(power_factor) AS avg_power_factor,
       count(*) FILTER (anomaly_status = 'ANOMALY') AS anomaly_count
FROM stored_readings
