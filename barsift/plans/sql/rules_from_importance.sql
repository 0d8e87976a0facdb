-- uses: logged_importances, known_names
SELECT
    target,
    'shap_' || string_agg(feature, '_' ORDER BY feature) || '_' || target AS rule_name,
    list(feature ORDER BY feature) AS features
FROM (
    SELECT target, feature
    FROM logged_importances, known_names
    WHERE importance >= 0.15 AND list_contains(targets, target)
    GROUP BY target, feature
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY max(importance) DESC, feature) <= 5
)
GROUP BY target
HAVING count(*) >= 2
