-- uses: logged_importances
SELECT
    combo, target,
    count(importance) AS n_features,
    coalesce(avg(importance), 0) AS shap_quality,
    n_features > 0 AND round(shap_quality, 9) < 0.005 AS pruned
FROM (SELECT combo, target FROM meta UNION SELECT combo, target FROM shap_features)
LEFT JOIN (SELECT * FROM logged_importances WHERE is_current) USING (combo, target)
GROUP BY combo, target
