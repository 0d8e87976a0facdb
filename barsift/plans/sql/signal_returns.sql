-- uses: rule_firings, returns_by_target
SELECT *
FROM (SELECT DISTINCT combo, symbol, bar_time FROM rule_firings WHERE status = 'flags')
JOIN returns_by_target USING (symbol, bar_time)
WHERE realised_return IS NOT NULL
