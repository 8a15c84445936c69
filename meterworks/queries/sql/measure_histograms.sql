WITH cells AS (
    SELECT unnest(['voltage', 'power_factor']) AS measure, unnest([voltage, power_factor]) AS x
    FROM meter_history
), ranges AS (
    SELECT measure, min(x) - 0.5 * (min(x) = max(x))::INT AS low,
           max(x) + 0.5 * (min(x) = max(x))::INT AS high
    FROM cells GROUP BY measure
), counts AS (
    SELECT measure, least(floor((x - low) * 50 / (high - low)), 49)::INT AS bin, count(*) AS n
    FROM cells JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin, low + bin * (high - low) / 50 AS bin_start,
       low + (bin + 1) * (high - low) / 50 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
LEFT JOIN counts USING (measure, bin)
