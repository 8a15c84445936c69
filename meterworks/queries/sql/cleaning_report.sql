-- uses: filled_cells
WITH incomplete AS (
    SELECT device_id, count(DISTINCT row_id) AS lost
    FROM filled_cells
    WHERE filled IS NULL AND measure NOT IN ('active_power', 'energy')
    GROUP BY ALL
), meters AS (
    SELECT device_id, count(*) AS total, count(ts) AS timed, count(DISTINCT ts) AS times,
           coalesce(max(lost), 0) AS lost
    FROM raw_readings LEFT JOIN incomplete USING (device_id)
    GROUP BY ALL
), actions AS (
    SELECT device_id,
           unnest(['rows_in', 'dropped_bad_time', 'dropped_duplicate', 'dropped_incomplete',
                   'rows_out']) AS action,
           'all' AS measure,
           unnest([total, total - timed, timed - times, lost, times - lost]) AS n
    FROM meters
    UNION ALL
    SELECT device_id, 'filled', measure, count(*)
    FROM filled_cells WHERE x IS NULL GROUP BY ALL
    UNION ALL
    SELECT device_id, 'clipped', measure, count(*)
    FROM filled_cells WHERE filled < low OR filled > high GROUP BY ALL
)
SELECT * FROM actions WHERE n > 0 OR action = 'rows_out'
