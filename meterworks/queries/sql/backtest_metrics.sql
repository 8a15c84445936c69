-- uses: logged_errors
SELECT device_id, model_name, count(*) AS n, avg(abs(miss)) AS mae,
       max(abs(miss)) AS max_abs_error, avg(miss) AS bias
FROM logged_errors
GROUP BY ALL
