-- uses: clean_bars, rule_firings
SELECT
    symbol, bar_time,
    coalesce(list(rule_name ORDER BY rule_name) FILTER (rule_name IS NOT NULL), []) AS fired,
    count(rule_name)::INT AS n_fired
FROM clean_bars LEFT JOIN rule_firings USING (symbol, bar_time)
GROUP BY symbol, bar_time
