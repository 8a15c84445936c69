-- The trimmed text of each required column in each line, and its value if it is a number.
-- uses: export_lines
SELECT *, CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN TRY_CAST(text AS DOUBLE) END AS number
FROM (
    SELECT line.file_id, line.line_no, line.device_id, name,
           trim(line.cells[list_position(header.cells, name)], ' ') AS text
    FROM export_lines AS line
    JOIN (
        SELECT file_id, cells, unnest(['timestamp', 'voltage', 'current', 'power_factor',
                                       'frequency', 'active_power', 'energy']) AS name
        FROM export_lines WHERE line_no = 0
    ) AS header USING (file_id)
    WHERE line.line_no > 0
)
