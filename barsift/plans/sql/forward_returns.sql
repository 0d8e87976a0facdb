-- uses: clean_bars
SELECT
    symbol, bar_time,
    lead(close_price, 1) OVER series / nullif(close_price, 0) - 1 AS return_5m,
    return_15m,
    lead(close_price, 6) OVER series / nullif(close_price, 0) - 1 AS return_30m,
    lead(close_price, 12) OVER series / nullif(close_price, 0) - 1 AS return_60m,
    lead(close_price, 48) OVER series / nullif(close_price, 0) - 1 AS return_240m,
    lead(close_price, 288) OVER series / nullif(close_price, 0) - 1 AS return_1440m
FROM clean_bars
WINDOW series AS (PARTITION BY symbol ORDER BY bar_time)
