-- uses: holding_features, returns_by_target, known_names
SELECT * EXCLUDE (holding, is_complete)
FROM (
    SELECT
        holding_features.*,
        list_sum([list_contains(holding, flags[place + 1])::INT << place FOR place IN range(22)])::BIGINT AS pattern
    FROM holding_features, known_names
    WHERE is_complete
)
JOIN returns_by_target USING (symbol, bar_time)
