-- uses: peak_analysis
-- uses: cost_report
SELECT device_id, ts AS latest_ts, voltage, current_a, power_factor, frequency, active_power,
       energy, total_energy_kwh, n_days, avg_daily_kwh, max_load_w, peak_ts, peak_hour,
       load_factor, monthly_cost
FROM (SELECT * FROM meter_history QUALIFY ts = max(ts) OVER (PARTITION BY device_id))
JOIN meter_tariffs USING (device_id)
JOIN peak_analysis USING (device_id)
LEFT JOIN (SELECT device_id, monthly_cost FROM cost_report) USING (device_id)
