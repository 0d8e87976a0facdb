-- uses: holding_features, valid_rules, returns_by_target
SELECT
    combo, target, cell,
    count(*) AS n_rows,
    count(*) FILTER (realised_return > 0) AS n_up,
    avg(realised_return) AS mean_return,
    stddev_samp(realised_return) AS stddev_return
FROM (
    SELECT
        combo, symbol, bar_time,
        array_to_string([list_contains(holding, name)::INT FOR name IN features], '') AS cell
    FROM holding_features, (SELECT DISTINCT combo, features FROM valid_rules WHERE status = 'flags')
    WHERE is_complete
)
JOIN returns_by_target USING (symbol, bar_time)
GROUP BY ALL
