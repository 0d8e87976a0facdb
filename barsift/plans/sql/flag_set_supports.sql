-- uses: flag_sets, training_patterns
SELECT flag_sets.*, coalesce(fired, 0)::BIGINT AS support
FROM flag_sets
LEFT JOIN (
    SELECT mask, sum(n) AS fired
    FROM (SELECT pattern, count(*) AS n FROM training_patterns WHERE target = 'return_15m' GROUP BY pattern)
    JOIN flag_sets ON pattern & mask = mask
    GROUP BY mask
) USING (mask)
