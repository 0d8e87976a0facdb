-- uses: clean_bars
SELECT
    symbol, bar_time,
    lag(close_price, 1) OVER series AS close_lag_1,
    lag(open_price, 1) OVER series AS open_lag_1,
    lag(return_15m, 1) OVER series AS return_lag_1,
    lag(rsi, 1) OVER series AS rsi_lag_1,
    lag(macd, 1) OVER series AS macd_lag_1,
    lag(volume::DOUBLE, 1) OVER series AS volume_lag_1,
    lag(close_price, 2) OVER series AS close_lag_2,
    lag(open_price, 2) OVER series AS open_lag_2,
    lag(return_15m, 2) OVER series AS return_lag_2,
    lag(rsi, 2) OVER series AS rsi_lag_2,
    lag(macd, 2) OVER series AS macd_lag_2,
    lag(volume::DOUBLE, 2) OVER series AS volume_lag_2,
    lag(close_price, 3) OVER series AS close_lag_3,
    lag(open_price, 3) OVER series AS open_lag_3,
    lag(return_15m, 3) OVER series AS return_lag_3,
    lag(rsi, 3) OVER series AS rsi_lag_3,
    lag(macd, 3) OVER series AS macd_lag_3,
    lag(volume::DOUBLE, 3) OVER series AS volume_lag_3
FROM clean_bars
WINDOW series AS (PARTITION BY symbol ORDER BY bar_time)
