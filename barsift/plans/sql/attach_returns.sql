-- uses: clean_bars, returns_by_target
SELECT
    run_at, combo, target, symbol, bar_time, prediction,
    if(isfinite(confidence), confidence, NULL) AS confidence,
    realised_return,
    bar_id IS NOT NULL AS bar_found
FROM predictions
LEFT JOIN clean_bars USING (symbol, bar_time)
LEFT JOIN returns_by_target USING (symbol, bar_time, target)
