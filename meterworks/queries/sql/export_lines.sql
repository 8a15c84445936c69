-- The non-empty lines of each raw file as cells. Line 0 is the header.
SELECT file_id, device_id, line_no,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
       ) AS cells
FROM (
    SELECT file_id, device_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT file_id, device_id,
               list_filter(regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n'),
                           lambda line: line <> '') AS lines
        FROM csv_files
    )
)
