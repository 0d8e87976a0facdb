-- uses: walk_forward_chunks
WITH spans AS (
    SELECT target, symbol, chunk, chunk_rows, min(bar_time) AS earliest, max(bar_time) AS latest
    FROM walk_forward_chunks
    GROUP BY ALL
)
SELECT
    target, symbol, train.chunk AS fold, chunk_rows,
    train.earliest AS train_from, train.latest AS train_to, test.earliest AS test_from, test.latest AS test_to
FROM spans AS train JOIN spans AS test USING (target, symbol, chunk_rows)
WHERE test.chunk = train.chunk + 1
