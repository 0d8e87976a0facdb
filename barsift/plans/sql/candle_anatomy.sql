-- uses: clean_bars
SELECT
    symbol, bar_time,
    h - l AS true_range,
    abs(c - o) AS body,
    h - greatest(o, c) AS wick,
    least(o, c) - l AS tail,
    body / nullif(h - l + 1e-5, 0) AS body_pct,
    wick / (body + 1e-5) AS wick_to_body,
    tail / (body + 1e-5) AS tail_to_body,
    if(o < c AND o < lag(c) OVER series AND c > lag(o) OVER series, 1, 0) AS bullish_engulfing,
    if(o > c AND o > lag(c) OVER series AND c < lag(o) OVER series, 1, 0) AS bearish_engulfing
FROM (SELECT symbol, bar_time, open_price AS o, high_price AS h, low_price AS l, close_price AS c FROM clean_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY bar_time)
