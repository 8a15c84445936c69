SELECT *
FROM stored_readings
WHERE ts BETWEEN TIMESTAMP '2025-09-20' AND TIMESTAMP '2025-10-04'
ORDER BY ts, reading_id
