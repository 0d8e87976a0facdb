-- uses: clean_bars, bar_flags, model_bar_scores
SELECT
    symbol, bar_time, close_price, below_ema8, below_orb,
    (score > 0)::INT AS prediction, 1 / (1 + exp(-score)) AS confidence, prediction AS predicted_signal
FROM clean_bars
JOIN bar_flags USING (symbol, bar_time)
LEFT JOIN (
    SELECT *
    FROM model_bar_scores
    WHERE family = 'boosted' AND task = 'classification' AND features = ['below_ema8', 'below_orb']
        AND target = 'return_15m'
) USING (symbol, bar_time)
