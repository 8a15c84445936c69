-- uses: logged_errors
SELECT model_name, unnest(['MAE', 'RMSE']) AS metric,
       unnest([avg(abs(miss)), sqrt(avg(miss * miss))]) AS watts
FROM logged_errors
GROUP BY model_name
