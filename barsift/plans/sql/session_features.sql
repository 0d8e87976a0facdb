-- uses: clean_bars
SELECT
    symbol, bar_time, session,
    sin(2 * pi() * bar_hour / 24) AS hour_sin,
    cos(2 * pi() * bar_hour / 24) AS hour_cos,
    floor(bar_minute / 5)::INT AS minute_bin,
    if(bar_hour = 6 AND bar_minute = 30, 1, 0) AS is_opening_bar,
    if(session IS NULL, NULL, close_price / nullif(lag(close_price) OVER alike, 0) - 1) AS session_return,
    if(session IS NOT NULL AND count(close_price) OVER five = 5, stddev_samp(close_price) OVER five, NULL)
        AS session_volatility
FROM (
    SELECT *, CASE
        WHEN bar_hour BETWEEN 1 AND 6 THEN 'premarket'
        WHEN bar_hour BETWEEN 7 AND 9 THEN 'open'
        WHEN bar_hour BETWEEN 10 AND 12 THEN 'mid'
        WHEN bar_hour BETWEEN 13 AND 14 THEN 'close'
    END AS session
    FROM clean_bars
)
WINDOW alike AS (PARTITION BY symbol, session ORDER BY bar_time), five AS (alike ROWS 4 PRECEDING)
