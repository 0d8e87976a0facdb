SELECT
    symbol, bar_time, bar_id,
    if(isfinite(COLUMNS('.*_price')), COLUMNS('.*_price'), NULL) AS "\0",
    volume,
    if(isfinite(COLUMNS('^(ema|vwap|rsi|macd|orb|premarket).*')), COLUMNS('^(ema|vwap|rsi|macd|orb|premarket).*'), NULL)
        AS "\0",
    bar_hour, bar_minute,
    if(isfinite(return_15m), return_15m, NULL) AS return_15m
FROM bars
WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY bar_id DESC) = 1
