-- uses: model_cell_scores, holding_features
SELECT *
FROM (
    SELECT
        symbol, bar_time, is_complete, model_id,
        array_to_string([list_contains(holding, name)::INT FOR name IN features], '') AS cell
    FROM holding_features, (SELECT DISTINCT model_id, features FROM model_cell_scores)
)
JOIN model_cell_scores USING (model_id, cell)
