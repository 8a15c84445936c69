-- uses: export_cells
WITH shapes AS (
    SELECT file_id, max(line_no) AS n_rows, arg_min(cells, line_no) AS header
    FROM export_lines GROUP BY ALL
), words AS (
    SELECT file_id, list(DISTINCT name) AS names
    FROM export_cells
    WHERE number IS NULL AND text NOT IN ('', 'NaN', 'nan', 'NA', 'N/A', 'null', 'NULL')
    GROUP BY ALL
), findings AS (
    SELECT file_id, device_id, coalesce(n_rows, 0) AS n_rows,
           list_filter(['timestamp'] || measures,
                       lambda name: NOT coalesce(list_contains(header, name), false)) AS missing,
           list_filter(measures, lambda name: list_contains(names, name)) AS non_numeric
    FROM (
        SELECT *, ['voltage', 'current', 'power_factor', 'frequency', 'active_power',
                   'energy'] AS measures
        FROM csv_files
    )
    LEFT JOIN shapes USING (file_id)
    LEFT JOIN words USING (file_id)
)
SELECT file_id, device_id, n_rows, missing AS missing_columns,
       CASE WHEN len(missing) = 0 THEN non_numeric ELSE [] END AS non_numeric_columns,
       len(missing) + len(non_numeric) = 0 AS is_valid
FROM findings
