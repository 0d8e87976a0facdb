-- uses: valid_rules, rule_firings
SELECT rule_name, combo, count(symbol) AS support, count(DISTINCT symbol) AS n_symbols, support >= 10 AS trainable
FROM valid_rules LEFT JOIN (SELECT * FROM rule_firings WHERE is_complete) USING (rule_name, combo)
WHERE combo IS NOT NULL
GROUP BY rule_name, combo
