-- uses: raw_cells
SELECT measure, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM bands LEFT JOIN (SELECT measure, x FROM raw_cells WHERE isfinite(x)) USING (measure)
GROUP BY ALL
