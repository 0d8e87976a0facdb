-- uses: store_models
SELECT
    model_id, family, task, features, target, cell_no,
    array_to_string([list_contains(truths, name)::INT FOR name IN features], '') AS cell,
    intercept + coalesce(list_sum([
        term.weight FOR term IN terms IF list_has_all(truths, term.all_of) AND NOT list_has_any(truths, term.none_of)
    ]), 0) AS score,
    if(task = 'classification', (score > 0)::INT, score) AS output
FROM (
    SELECT *, [features[place + 1] FOR place IN range(len(features)) IF (cell_no >> place) & 1 = 1] AS truths
    FROM (
        SELECT *, unnest(range(1 << len(features))) AS cell_no
        FROM saved_models
        WHERE model_id IN (SELECT model_id FROM store_models WHERE usable)
    )
)
