-- uses: csv_read_files
-- uses: csv_structure_check
-- uses: bands
WITH firsts AS (
    SELECT * FROM csv_read_files
    WHERE ts IS NOT NULL AND file_id IN (SELECT file_id FROM csv_structure_check WHERE is_valid)
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY file_id, line_no) = 1
), cells AS (
    SELECT device_id, ts, place,
           unnest(['voltage', 'current_a', 'power_factor', 'frequency']) AS measure,
           unnest([voltage, current_a, power_factor, frequency]) AS x
    FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts) AS place FROM firsts)
), neighbours AS (
    SELECT *, lag(x IGNORE NULLS) OVER series AS x0, lead(x IGNORE NULLS) OVER series AS x1,
           lag(CASE WHEN x IS NOT NULL THEN place END IGNORE NULLS) OVER series AS p0,
           lead(CASE WHEN x IS NOT NULL THEN place END IGNORE NULLS) OVER series AS p1
    FROM cells
    WINDOW series AS (PARTITION BY device_id, measure ORDER BY ts)
), clipped AS (
    SELECT device_id, ts, measure, greatest(low, least(high, filled)) AS x
    FROM (
        SELECT *, coalesce(x, (x1 - x0) / (p1 - p0) * (place - p0) + x0, x0, x1) AS filled
        FROM neighbours
    )
    JOIN bands USING (measure)
    WHERE filled IS NOT NULL
), complete AS (
    SELECT device_id, ts,
           max(x) FILTER (measure = 'voltage') AS voltage,
           max(x) FILTER (measure = 'current_a') AS current_a,
           max(x) FILTER (measure = 'power_factor') AS power_factor,
           max(x) FILTER (measure = 'frequency') AS frequency
    FROM clipped GROUP BY device_id, ts HAVING count(*) = 4
)
SELECT *, round_even(voltage * current_a * power_factor * 100, 0) / 100 AS active_power,
       round_even(active_power / 1000 * 1e5, 0) / 1e5 AS energy
FROM complete
