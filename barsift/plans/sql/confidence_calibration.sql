-- uses: attach_returns
SELECT
    combo, target,
    least(floor(confidence * 10), 9)::INT AS band,
    count(*) AS n_rows,
    avg(confidence) AS avg_confidence,
    avg((realised_return > 0)::INT) AS up_share,
    avg(((prediction = 1) = (realised_return > 0))::INT) AS accuracy,
    avg(realised_return) AS avg_return
FROM attach_returns
WHERE realised_return IS NOT NULL AND confidence BETWEEN 0 AND 1
GROUP BY ALL
