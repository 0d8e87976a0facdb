-- uses: rule_reach, rule_firings
WITH together AS (
    SELECT a.rule_name AS rule_a, b.rule_name AS rule_b, count(*) AS n_bars
    FROM rule_firings AS a JOIN rule_firings AS b USING (symbol, bar_time)
    GROUP BY ALL
)
SELECT rule_a, rule_b, n_a, n_b, coalesce(n_bars, 0) AS n_both, n_both / nullif(n_a + n_b - n_both, 0) AS jaccard
FROM (SELECT rule_name AS rule_a, n_signals AS n_a FROM rule_reach)
JOIN (SELECT rule_name AS rule_b, n_signals AS n_b FROM rule_reach) ON rule_a < rule_b
LEFT JOIN together USING (rule_a, rule_b)
