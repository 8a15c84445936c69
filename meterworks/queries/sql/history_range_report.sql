WITH chosen AS (
    SELECT * FROM meter_history WHERE ts::DATE BETWEEN '2025-06-01' AND '2025-09-15'
), days AS (
    SELECT device_id, sum(energy) AS kwh,
           row_number() OVER (PARTITION BY device_id ORDER BY ts::DATE) - 1 AS ordinal
    FROM chosen GROUP BY device_id, ts::DATE
), trends AS (
    SELECT device_id, CASE WHEN count(*) < 3 THEN 0 ELSE regr_slope(kwh, ordinal) END AS trend
    FROM days GROUP BY device_id
)
SELECT device_id, count(*) AS samples, sum(energy) AS total_energy_kwh,
       count(DISTINCT ts::DATE) AS n_days, max(active_power) AS max_load_w,
       avg(active_power) AS avg_load_w, min(active_power) AS min_load_w,
       max(trend) AS trend_kwh_per_day
FROM chosen JOIN trends USING (device_id)
GROUP BY device_id
