-- uses: model_bar_scores
SELECT symbol, model_id, target, bar_time, (score > 0)::INT AS prediction, 1 / (1 + exp(-score)) AS confidence
FROM model_bar_scores
WHERE task = 'classification'
QUALIFY bar_time = max(bar_time) OVER (PARTITION BY symbol)
