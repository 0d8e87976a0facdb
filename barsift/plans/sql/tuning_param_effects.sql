-- uses: finished_searches
WITH members AS (
    SELECT
        id, score_after, shap_after,
        unnest(json_keys(settings)) AS param,
        unnest(json_extract(settings, '$.*')) AS member,
        generate_subscripts(json_keys(settings), 1) AS place
    FROM (SELECT *, try_cast(best_params AS JSON) AS settings FROM finished_searches)
)
SELECT
    param, member::DOUBLE AS param_value,
    count(*) AS n_runs, avg(score_after) AS avg_score, avg(shap_after) AS avg_shap
FROM (SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY id, param))
WHERE param IN ('n_estimators', 'max_depth', 'learning_rate', 'subsample', 'colsample_bytree')
    AND json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY ALL
