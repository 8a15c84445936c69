-- uses: raw_cells
SELECT device_id, measure, count(*) - count(x) AS n_missing, count(x) AS n_out_of_range
FROM raw_cells
WHERE x IS NULL OR x < low OR x > high
GROUP BY ALL
