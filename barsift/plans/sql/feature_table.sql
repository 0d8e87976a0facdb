-- uses: clean_bars, bar_flags, level_distances, candle_anatomy, lag_features, volatility_momentum, session_features
SELECT * EXCLUDE (bar_id)
FROM clean_bars
JOIN bar_flags USING (symbol, bar_time)
JOIN level_distances USING (symbol, bar_time)
JOIN candle_anatomy USING (symbol, bar_time)
JOIN lag_features USING (symbol, bar_time)
JOIN volatility_momentum USING (symbol, bar_time)
JOIN session_features USING (symbol, bar_time)
