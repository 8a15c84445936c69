-- The cells of each meter's series, with their known neighbours and their value after filling.
-- uses: raw_cells
WITH cells AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, measure ORDER BY ts) AS place
    FROM raw_cells
    WHERE row_id IN (
        SELECT min(row_id) FROM raw_readings WHERE ts IS NOT NULL GROUP BY device_id, ts
    )
), neighbours AS (
    SELECT *, lag(x IGNORE NULLS) OVER series AS x0, lead(x IGNORE NULLS) OVER series AS x1,
           lag(CASE WHEN x IS NOT NULL THEN place END IGNORE NULLS) OVER series AS p0,
           lead(CASE WHEN x IS NOT NULL THEN place END IGNORE NULLS) OVER series AS p1
    FROM cells
    WINDOW series AS (PARTITION BY device_id, measure ORDER BY ts)
)
SELECT *, coalesce(x, (x1 - x0) / (p1 - p0) * (place - p0) + x0, x0, x1) AS filled
FROM neighbours
