-- uses: clean_bars
SELECT
    symbol, bar_time,
    (close_price < ema_8) IS TRUE AS below_ema8,
    (close_price < ema_21) IS TRUE AS below_ema21,
    (close_price < ema_200) IS TRUE AS below_ema200,
    (close_price > ema_8) IS TRUE AS above_ema8,
    (close_price > ema_21) IS TRUE AS above_ema21,
    (close_price > ema_200) IS TRUE AS above_ema200,
    (close_price < vwap) IS TRUE AS below_vwap,
    (close_price > vwap) IS TRUE AS above_vwap,
    (close_price < orb_low) IS TRUE AS below_orbLow,
    (close_price > orb_low) IS TRUE AS above_orbLow,
    (close_price < orb_high) IS TRUE AS below_orbHigh,
    (close_price > orb_high) IS TRUE AS above_orbHigh,
    (close_price < premarket_low) IS TRUE AS below_prevLow,
    (close_price > premarket_high) IS TRUE AS above_prevHigh,
    (rsi < 30) IS TRUE AS rsi_low,
    (rsi > 70) IS TRUE AS rsi_high,
    (macd < macd_signal) IS TRUE AS macd_cross_down,
    (macd > macd_signal) IS TRUE AS macd_cross_up,
    (count(volume) OVER ten = 10 AND 20 * volume > 3 * sum(volume) OVER ten) IS TRUE AS vol_spike,
    (
        count(high_price - low_price) OVER five = 5
        AND high_price - low_price < avg(high_price - low_price) OVER five - 1e-9
    ) IS TRUE AS narrow_range,
    (close_price < (orb_high + orb_low) / 2) IS TRUE AS below_orb,
    (close_price > (orb_high + orb_low) / 2) IS TRUE AS above_orb
FROM clean_bars
WINDOW
    ten AS (PARTITION BY symbol ORDER BY bar_time ROWS 9 PRECEDING),
    five AS (PARTITION BY symbol ORDER BY bar_time ROWS 4 PRECEDING)
