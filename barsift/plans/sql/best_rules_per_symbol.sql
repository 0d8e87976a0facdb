-- uses: flag_sets, training_patterns
SELECT
    symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY n_up / total_signals DESC, total_signals DESC, n_flags, combo)::INT
        AS rank_no,
    combo, total_signals, n_up, n_up / total_signals AS up_share
FROM (
    SELECT symbol, combo, n_flags, count(*) AS total_signals, count(*) FILTER (realised_return > 0) AS n_up
    FROM training_patterns JOIN flag_sets ON pattern & mask = mask
    WHERE target = 'return_15m' AND n_flags BETWEEN 2 AND 4
    GROUP BY ALL
)
WHERE total_signals >= 10
QUALIFY rank_no <= 3
