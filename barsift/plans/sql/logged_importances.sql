SELECT
    * REPLACE (if(isfinite(importance), importance, NULL) AS importance),
    id = max(id) OVER (PARTITION BY combo, target, feature) AS is_current
FROM shap_features
