-- uses: flag_sets, training_patterns
WITH patterns AS (
    SELECT
        pattern, target,
        count(*) AS n,
        count(*) FILTER (realised_return > 0) AS n_up,
        count(*) FILTER (realised_return > 1e-2) AS n_successful,
        sum(realised_return) AS total
    FROM training_patterns
    GROUP BY ALL
)
SELECT
    combo, target,
    sum(n)::BIGINT AS total_signals,
    sum(n_up) / sum(n) AS up_share,
    sum(n_successful) / sum(n) AS success_rate,
    sum(total) / sum(n) AS avg_return,
    avg_return - any_value(overall) AS edge
FROM patterns
JOIN (SELECT target, avg(realised_return) AS overall FROM training_patterns GROUP BY target) USING (target)
JOIN flag_sets ON pattern & mask = mask AND n_flags BETWEEN 2 AND 4
GROUP BY combo, target
HAVING sum(n) >= 10
