-- uses: raw_known
WITH checked AS (
    SELECT device_id, row_id,
           CASE WHEN isfinite(active_power + voltage + current_a + power_factor)
                THEN active_power - voltage * current_a * power_factor END AS residual
    FROM raw_known
)
SELECT device_id, count(residual) AS n_checked, avg(residual) AS mean_residual_w,
       max(abs(residual)) AS max_abs_residual_w,
       first(row_id ORDER BY abs(residual) DESC, row_id) FILTER (residual IS NOT NULL)
           AS worst_row_id
FROM checked
GROUP BY ALL
