-- uses: attach_returns
SELECT
    run_at, combo AS strategy, target, bar_time::DATE AS trade_date,
    count(*) AS n_rows,
    count(*) FILTER (prediction = 1) AS signals_triggered,
    avg(confidence) AS avg_confidence,
    avg(realised_return) AS avg_predicted_return
FROM attach_returns
WHERE bar_time IS NOT NULL
GROUP BY ALL
