-- uses: training_table
SELECT COLUMNS(lambda name: name NOT LIKE 'return%')
FROM (
    SELECT * EXCLUDE (
        volume, bar_hour, bar_minute, session, minute_bin, is_opening_bar,
        ema8_cross_ema21, ema21_cross_ema90, bullish_engulfing, bearish_engulfing
    )
    FROM training_table
)
