-- uses: training_features
SELECT device_id, ts, position, CASE WHEN 5 * position <= 4 * n THEN 'train' ELSE 'test' END AS side
FROM (
    SELECT *, row_number() OVER (ORDER BY ts, device_id) AS position, count(*) OVER () AS n
    FROM training_features
)
