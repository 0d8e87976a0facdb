-- uses: feature_types
SELECT feature, feature_type, count(*) AS n_rows, max(importance) AS max_importance
FROM feature_types
WHERE importance >= 0.01
GROUP BY ALL
