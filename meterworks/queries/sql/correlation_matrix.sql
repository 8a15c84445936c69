-- uses: raw_cells
WITH cells AS (
    SELECT row_id, measure, x FROM raw_cells WHERE isfinite(x)
), measured AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n, corr(a.x, b.x) AS r
    FROM cells AS a JOIN cells AS b USING (row_id)
    GROUP BY ALL
), pairs AS (
    SELECT measure AS measure_a, unnest(list(measure) OVER ()) AS measure_b FROM bands
)
SELECT measure_a, measure_b, coalesce(n, 0) AS n_pairs, if(isnan(r), NULL, r) AS correlation
FROM pairs LEFT JOIN measured USING (measure_a, measure_b)
