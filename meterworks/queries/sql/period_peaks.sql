-- uses: daily_consumption
-- uses: weekly_consumption
-- uses: monthly_consumption
WITH periods AS (
    SELECT device_id, 'day' AS period, reading_date AS period_label, energy_kwh, max_power_w
    FROM daily_consumption
    UNION ALL
    SELECT device_id, 'week', week_end, energy_kwh, max_power_w FROM weekly_consumption
    UNION ALL
    SELECT device_id, 'month', month_start, energy_kwh, max_power_w FROM monthly_consumption
)
SELECT * EXCLUDE (most)
FROM (SELECT *, max(energy_kwh) OVER (PARTITION BY device_id, period) AS most FROM periods)
WHERE energy_kwh >= most - 1e-9 * abs(most)
QUALIFY row_number() OVER (PARTITION BY device_id, period ORDER BY period_label) = 1
