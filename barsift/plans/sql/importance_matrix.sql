-- uses: logged_importances
SELECT *
FROM (SELECT combo, target, feature, importance FROM logged_importances WHERE is_current)
PIVOT (
    max(importance) FOR feature IN (
        'below_ema8', 'below_ema21', 'below_ema200', 'above_ema8', 'above_ema21', 'above_ema200', 'below_vwap',
        'above_vwap', 'below_orbLow', 'above_orbLow', 'below_orbHigh', 'above_orbHigh', 'below_prevLow',
        'above_prevHigh', 'rsi_low', 'rsi_high', 'macd_cross_down', 'macd_cross_up', 'vol_spike', 'narrow_range',
        'below_orb', 'above_orb'
    )
    GROUP BY combo, target
)
