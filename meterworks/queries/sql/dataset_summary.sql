-- uses: raw_known
SELECT device_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       7 * count(*) - count(ts) - count(voltage) - count(current_a) - count(power_factor)
           - count(frequency) - count(active_power) - count(energy) AS missing_cells,
       count(*) - count(DISTINCT coalesce(ts::VARCHAR, '')) AS duplicate_ts,
       min(active_power) AS min_power_w, avg(active_power) AS mean_power_w,
       max(active_power) AS max_power_w, coalesce(sum(energy), 0) AS total_energy_kwh,
       greatest((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000, 1) AS span_days,
       total_energy_kwh / span_days AS kwh_per_day
FROM raw_known
GROUP BY device_id
