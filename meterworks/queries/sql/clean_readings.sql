-- uses: filled_cells
WITH clipped AS (
    SELECT row_id, device_id, ts,
           max(y) FILTER (measure = 'voltage') AS voltage,
           max(y) FILTER (measure = 'current_a') AS current_a,
           max(y) FILTER (measure = 'power_factor') AS power_factor,
           max(y) FILTER (measure = 'frequency') AS frequency
    FROM (SELECT *, greatest(low, least(high, filled)) AS y FROM filled_cells)
    WHERE filled IS NOT NULL
    GROUP BY ALL
)
SELECT *, round_even(voltage * current_a * power_factor * 100, 0) / 100 AS active_power,
       round_even(active_power / 1000 * 1e5, 0) / 1e5 AS energy
FROM clipped
WHERE voltage + current_a + power_factor + frequency IS NOT NULL
