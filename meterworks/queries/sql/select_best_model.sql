-- uses: forecast_metrics
WITH scores AS (
    SELECT device_id, model_name, trained, unnest(['mae', 'rmse', 'r2', 'mape']) AS metric,
           unnest([mae, rmse, r2, mape]) AS score
    FROM forecast_metrics
    JOIN (SELECT device_id, model_name, min(entry_id) AS trained FROM forecast_log GROUP BY ALL)
        USING (device_id, model_name)
), contests AS (
    SELECT *, count(*) OVER contest AS n_models,
           CASE WHEN metric = 'r2' THEN max(score) OVER contest ELSE min(score) OVER contest END
               AS best
    FROM scores WHERE score IS NOT NULL
    WINDOW contest AS (PARTITION BY device_id, metric)
)
SELECT device_id, metric, arg_min(model_name, trained) AS best_model,
       arg_min(score, trained) AS best_value, n_models
FROM contests
WHERE abs(score - best) <= 1e-9 * abs(best)
GROUP BY ALL
