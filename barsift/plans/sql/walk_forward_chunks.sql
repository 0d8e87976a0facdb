-- uses: returns_by_target
SELECT *, (place // chunk_rows + 1)::INT AS chunk
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY target, symbol ORDER BY bar_time) - 1 AS place,
        count(*) OVER (PARTITION BY target, symbol) // 5 AS chunk_rows
    FROM returns_by_target
    WHERE realised_return IS NOT NULL
)
WHERE place < 5 * chunk_rows
