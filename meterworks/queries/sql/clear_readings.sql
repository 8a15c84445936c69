SELECT count(*) AS rows_removed, 0::BIGINT AS rows_left FROM stored_readings
