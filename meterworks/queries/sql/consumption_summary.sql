-- uses: daily_consumption
-- uses: weekly_consumption
-- uses: monthly_consumption
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY reading_date) - 1 AS ordinal
    FROM daily_consumption
), weeks AS (
    SELECT device_id, avg(energy_kwh) AS weekly FROM weekly_consumption GROUP BY ALL
), months AS (
    SELECT device_id, avg(energy_kwh) AS monthly FROM monthly_consumption GROUP BY ALL
)
SELECT device_id, sum(energy_kwh) AS total_energy_kwh, count(*) AS n_days,
       avg(energy_kwh) AS avg_daily_kwh, max(energy_kwh) AS max_daily_kwh,
       min(energy_kwh) AS min_daily_kwh, max(weekly) AS avg_weekly_kwh,
       max(monthly) AS avg_monthly_kwh,
       CASE WHEN count(*) < 3 THEN 0 ELSE regr_slope(energy_kwh, ordinal) END AS trend_kwh_per_day
FROM days JOIN weeks USING (device_id) JOIN months USING (device_id)
GROUP BY device_id
