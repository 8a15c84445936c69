-- uses: base_loads
SELECT device_id, ts, active_power,
       base * factor * CASE WHEN isodow(ts) >= 6 THEN 1.12 ELSE 1 END
           * (1 + 0.18 * sin(2 * pi() * (dayofyear(ts) - 60) / 365)) AS expected_w,
       active_power - expected_w AS deviation_w
FROM base_loads LEFT JOIN hour_factors ON hour(ts) = hour_of_day
