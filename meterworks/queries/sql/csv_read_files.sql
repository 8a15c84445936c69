-- uses: export_cells
SELECT file_id, line_no, device_id,
       max(TRY_CAST(text AS TIMESTAMP)) FILTER (
           name = 'timestamp'
           AND regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
       ) AS ts,
       max(number) FILTER (name = 'voltage') AS voltage,
       max(number) FILTER (name = 'current') AS current_a,
       max(number) FILTER (name = 'power_factor') AS power_factor,
       max(number) FILTER (name = 'frequency') AS frequency,
       max(number) FILTER (name = 'active_power') AS active_power,
       max(number) FILTER (name = 'energy') AS energy
FROM export_cells
GROUP BY ALL
