-- uses: feature_table, training_table
SELECT symbol, bar_time, holding, training_table.symbol IS NOT NULL AS is_complete
FROM (
    SELECT symbol, bar_time, coalesce(list(feature) FILTER (abs(amount) >= 1e-9), []) AS holding
    FROM (SELECT symbol, bar_time, COLUMNS(* EXCLUDE (symbol, bar_time, session))::DOUBLE FROM feature_table)
        UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE (symbol, bar_time))))
    GROUP BY symbol, bar_time
)
LEFT JOIN training_table USING (symbol, bar_time)
