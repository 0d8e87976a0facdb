-- uses: clean_bars, feature_table
SELECT
    symbol, bar_time, bar_id, close_lag_1, close_lag_2, close_lag_3, rolling_vol_5, momentum_3, ema_slope,
    vol_spike, narrow_range, bullish_engulfing, bearish_engulfing, session_return, session_volatility
FROM feature_table JOIN clean_bars USING (symbol, bar_time)
