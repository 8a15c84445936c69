-- uses: raw_known
SELECT (row_number() OVER (ORDER BY ts, row_id))::INT AS position, *
FROM raw_known
WHERE ts IS NOT NULL
QUALIFY position <= 500
