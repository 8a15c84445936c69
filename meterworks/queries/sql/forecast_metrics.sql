-- uses: logged_errors
SELECT device_id, model_name, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(miss = 0)::DOUBLE
            ELSE 1 - sum(miss * miss) / sum(pow(actual - centre, 2)) END AS r2,
       100 * avg(abs(miss / actual)) FILTER (abs(actual) > 1) AS mape
FROM (SELECT *, avg(actual) OVER (PARTITION BY device_id, model_name) AS centre FROM logged_errors)
GROUP BY device_id, model_name
