-- uses: signal_returns, session_features
SELECT
    combo, target,
    date_trunc('month', bar_time)::DATE AS month_start,
    coalesce(session, 'none') AS session,
    count(*) AS total_signals,
    avg((realised_return > 0)::INT) AS up_share,
    avg((realised_return > 1e-2)::INT) AS success_rate,
    avg(realised_return) AS avg_return
FROM signal_returns JOIN session_features USING (symbol, bar_time)
GROUP BY ALL
