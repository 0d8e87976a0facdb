-- uses: logged_importances
SELECT id, combo, target, feature, importance, CASE
    WHEN feature IN ('hour_sin', 'hour_cos', 'session', 'minute_bin', 'is_opening_bar') THEN 'time'
    WHEN feature IN (
        'distance_orbLow', 'distance_orbHigh', 'dist_to_prevClose', 'below_orbLow', 'above_orbHigh', 'below_prevLow'
    ) THEN 'level'
    WHEN feature IN (
        'rsi_low', 'rsi_high', 'macd_cross_up', 'macd_cross_down', 'ema8_cross_ema21', 'ema21_cross_ema90'
    ) THEN 'indicator'
    WHEN feature IN ('ema8_gt_ema21', 'ema21_gt_ema90') THEN 'trend'
    WHEN feature IN ('vol_spike', 'volume_change') THEN 'volume'
    WHEN feature IN ('body', 'body_pct', 'wick', 'tail', 'wick_to_body', 'tail_to_body') THEN 'structure'
END AS feature_type
FROM logged_importances
