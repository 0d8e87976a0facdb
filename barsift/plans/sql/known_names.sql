SELECT
    [
        'below_ema8', 'below_ema21', 'below_ema200', 'above_ema8', 'above_ema21', 'above_ema200', 'below_vwap',
        'above_vwap', 'below_orbLow', 'above_orbLow', 'below_orbHigh', 'above_orbHigh', 'below_prevLow',
        'above_prevHigh', 'rsi_low', 'rsi_high', 'macd_cross_down', 'macd_cross_up', 'vol_spike', 'narrow_range',
        'below_orb', 'above_orb'
    ] AS flags,
    [
        'distance_vwap', 'distance_orbLow', 'distance_orbHigh', 'distance_ema8', 'distance_ema21', 'ema8_cross_ema21',
        'ema21_cross_ema90', 'true_range', 'body', 'wick', 'tail', 'body_pct', 'wick_to_body', 'tail_to_body',
        'bullish_engulfing', 'bearish_engulfing', 'rolling_vol_5', 'momentum_3', 'ema_slope', 'hour_sin', 'hour_cos',
        'minute_bin', 'is_opening_bar', 'session_return', 'session_volatility'
    ] || flatten([
        [name || '_lag_' || step FOR step IN [1, 2, 3]] FOR name IN ['close', 'open', 'return', 'rsi', 'macd', 'volume']
    ]) AS numbers,
    ['return_5m', 'return_15m', 'return_30m', 'return_60m', 'return_240m', 'return_1440m'] AS targets
