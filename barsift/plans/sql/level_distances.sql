-- uses: clean_bars
SELECT
    symbol, bar_time,
    (close_price - vwap) / nullif(close_price, 0) AS distance_vwap,
    (close_price - orb_low) / nullif(close_price, 0) AS distance_orbLow,
    (orb_high - close_price) / nullif(close_price, 0) AS distance_orbHigh,
    (close_price - ema_8) / nullif(close_price, 0) AS distance_ema8,
    (close_price - ema_21) / nullif(close_price, 0) AS distance_ema21,
    if(ema_8 > ema_21, 1, 0) AS ema8_cross_ema21,
    if(ema_21 > ema_90, 1, 0) AS ema21_cross_ema90
FROM clean_bars
