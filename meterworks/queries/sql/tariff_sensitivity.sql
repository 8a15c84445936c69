-- uses: cost_report
SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY rate))::INT AS position, rate,
       round_even(round_even(avg_daily_kwh * 30 * rate * 1e8, 0) / 1e8 * 100, 0) / 100
           AS monthly_cost,
       round_even(round_even(avg_daily_kwh * 365 * rate * 1e8, 0) / 1e8 * 100, 0) / 100
           AS yearly_cost
FROM (
    SELECT DISTINCT device_id, avg_daily_kwh,
           round_even(tariff_per_kwh * unnest([50, 75, 100, 125, 150]), 0) / 100 AS rate
    FROM cost_report
)
