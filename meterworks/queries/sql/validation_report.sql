-- uses: measure_findings
SELECT device_id, count(*) AS n_rows, count(*) - count(ts) AS invalid_timestamps,
       count(ts) - count(DISTINCT ts) AS duplicate_timestamps,
       coalesce(max(missing), 0)::BIGINT AS missing_values,
       coalesce(max(implausible), 0)::BIGINT AS out_of_range,
       count(*) FILTER (abs(active_power - expected) / greatest(abs(expected), 1) > 0.02)
           AS power_mismatches
FROM (SELECT *, voltage * current_a * power_factor AS expected FROM raw_known)
LEFT JOIN (
    SELECT device_id, sum(n_missing) AS missing, sum(n_out_of_range) AS implausible
    FROM measure_findings GROUP BY ALL
) USING (device_id)
GROUP BY ALL
