-- uses: logged_errors
SELECT model_name, hour(ts)::INT AS hour_of_day, count(*) AS n, avg(abs(miss)) AS mae
FROM logged_errors
GROUP BY ALL
