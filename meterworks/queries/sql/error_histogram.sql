-- uses: logged_errors
WITH ranges AS (
    SELECT model_name, min(miss) - 0.5 * (min(miss) = max(miss))::INT AS low,
           max(miss) + 0.5 * (min(miss) = max(miss))::INT AS high
    FROM logged_errors GROUP BY model_name
), counts AS (
    SELECT model_name, least(floor((miss - low) * 40 / (high - low)), 39)::INT AS bin,
           count(*) AS n
    FROM logged_errors JOIN ranges USING (model_name) GROUP BY ALL
)
SELECT model_name, bin, low + bin * (high - low) / 40 AS bin_start,
       low + (bin + 1) * (high - low) / 40 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges)
LEFT JOIN counts USING (model_name, bin)
