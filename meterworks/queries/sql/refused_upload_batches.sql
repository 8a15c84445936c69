-- uses: uploads_known
WITH gaps AS (
    SELECT batch_id, upload_id, unnest([1, 2, 3, 4]) AS place,
           unnest([voltage, current_a, power_factor, frequency]) AS x
    FROM uploads_known
)
SELECT batch_id, count(DISTINCT upload_id) AS incomplete_rows,
       list_select(['voltage', 'current_a', 'power_factor', 'frequency'],
                   list_sort(list(DISTINCT place))) AS missing_fields
FROM gaps
WHERE x IS NULL
GROUP BY batch_id
