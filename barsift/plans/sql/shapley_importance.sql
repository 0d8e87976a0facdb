-- uses: shapley_values
SELECT
    model_id, feature,
    sum(n_rows * abs(shap_value)) / sum(n_rows) AS importance,
    avg(importance) OVER (PARTITION BY model_id) AS shap_quality,
    round(shap_quality, 9) < 0.005 AS pruned
FROM shapley_values
GROUP BY model_id, feature
