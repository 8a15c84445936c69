WITH sorted AS (
    SELECT device_id, list(active_power ORDER BY active_power) AS loads,
           9 * (count(*) - 1) AS tenths
    FROM meter_history GROUP BY device_id
), thresholds AS (
    SELECT device_id, loads[tenths // 10 + 1] AS below, loads[(tenths + 9) // 10 + 1] AS above,
           below + (above - below) * (tenths - tenths // 10 * 10) / 10 AS threshold_w
    FROM sorted
)
SELECT device_id, ts, active_power, threshold_w
FROM meter_history JOIN thresholds USING (device_id)
WHERE active_power >= threshold_w
