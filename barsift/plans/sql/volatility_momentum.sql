-- uses: clean_bars
SELECT
    symbol, bar_time,
    if(count(high_price - low_price) OVER five = 5, stddev_samp(high_price - low_price) OVER five, NULL)
        AS rolling_vol_5,
    close_price - lag(close_price, 3) OVER series AS momentum_3,
    ema_21 - lag(ema_21, 3) OVER series AS ema_slope
FROM clean_bars
WINDOW series AS (PARTITION BY symbol ORDER BY bar_time), five AS (series ROWS 4 PRECEDING)
