-- uses: clean_bars
WITH arrivals AS (
    SELECT
        symbol,
        count(*) AS n_rows,
        count(*) FILTER (bar_time IS NULL) AS n_no_time,
        count(*) FILTER (bar_time < newest) AS n_late
    FROM (SELECT *, max(bar_time) OVER (PARTITION BY symbol ORDER BY bar_id) AS newest FROM bars)
    GROUP BY symbol
), series AS (
    SELECT *, lag(bar_time) OVER in_time AS previous, lead(close_price, 3) OVER in_time AS later_close
    FROM clean_bars
    WINDOW in_time AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT
    symbol, n_rows, n_no_time, n_late,
    n_rows - n_no_time - count(bar_id) AS n_superseded,
    count(bar_id) AS n_clean,
    count(bar_id) FILTER (open_price + high_price + low_price + close_price IS NULL) AS n_missing_price,
    count(open_price + high_price + low_price + close_price) FILTER (
        open_price NOT BETWEEN low_price AND high_price OR close_price NOT BETWEEN low_price AND high_price
    ) AS n_bad_range,
    count(*) FILTER (bar_time > previous + INTERVAL 5 MINUTE AND bar_time::DATE = previous::DATE) AS n_gaps,
    count(*) FILTER (abs(return_15m - (later_close / nullif(close_price, 0) - 1)) > 1e-4) AS n_label_mismatch
FROM arrivals LEFT JOIN series USING (symbol)
GROUP BY symbol, n_rows, n_no_time, n_late
