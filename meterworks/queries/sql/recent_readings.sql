SELECT (row_number() OVER (ORDER BY ts NULLS FIRST, reading_id))::INT AS position, *
FROM (SELECT * FROM stored_readings ORDER BY ts DESC NULLS LAST, reading_id DESC LIMIT 100)
