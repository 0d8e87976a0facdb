-- uses: store_models, model_bar_scores, returns_by_target
SELECT
    model_id, task, target,
    count(score) AS n_rows,
    if(
        task = 'classification',
        avg(((score > 0) = (realised_return > 0))::INT),
        1 - avg((realised_return - score) ^ 2) / nullif(var_pop(realised_return), 0)
    ) AS accuracy
FROM store_models
LEFT JOIN (
    SELECT model_id, score, realised_return
    FROM model_bar_scores JOIN returns_by_target USING (symbol, bar_time, target)
    WHERE is_complete
) USING (model_id)
WHERE usable
GROUP BY model_id, task, target
