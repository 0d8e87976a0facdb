-- uses: clean_bars, model_bar_scores
SELECT
    symbol, bar_time,
    count(score)::INT AS n_models,
    (count(*) FILTER (score > 0))::INT AS n_up,
    avg(1 / (1 + exp(-score))) AS avg_confidence,
    first(model_id ORDER BY score DESC, model_id) AS top_model_id
FROM clean_bars
LEFT JOIN (
    SELECT * FROM model_bar_scores WHERE task = 'classification' AND target = 'return_15m'
) USING (symbol, bar_time)
GROUP BY symbol, bar_time
