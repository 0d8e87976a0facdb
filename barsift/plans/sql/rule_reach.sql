-- uses: valid_rules, rule_firings
SELECT
    rule_name,
    count(symbol) AS n_signals,
    count(DISTINCT symbol) AS n_symbols,
    count(DISTINCT bar_time::DATE || symbol) AS n_symbol_days
FROM valid_rules LEFT JOIN rule_firings USING (rule_name, combo)
WHERE combo IS NOT NULL
GROUP BY rule_name
