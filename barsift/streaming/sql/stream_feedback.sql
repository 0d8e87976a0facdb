-- uses: attach_returns
SELECT
    combo, target,
    count(realised_return) FILTER (prediction = 1) AS total_signals,
    count(*) FILTER (prediction = 1 AND realised_return IS NULL) AS pending_signals,
    coalesce(avg((realised_return > 1e-2)::INT) FILTER (prediction = 1), 0) AS success_rate,
    avg(realised_return) FILTER (prediction = 1) AS avg_return
FROM attach_returns
GROUP BY ALL
