-- uses: clean_bars, holding_features, valid_rules
SELECT symbol, bar_time, list(rule_name ORDER BY rule_name) AS started, close_price
FROM (SELECT *, lag(holding) OVER (PARTITION BY symbol ORDER BY bar_time) AS held_before FROM holding_features)
JOIN clean_bars USING (symbol, bar_time)
JOIN valid_rules ON list_has_all(holding, features) AND list_has_all(held_before, features) IS NOT TRUE
WHERE status = 'flags'
GROUP BY ALL
