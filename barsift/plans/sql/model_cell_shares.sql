-- uses: model_bar_scores
SELECT
    model_id, features, cell, cell_no, output,
    count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY model_id) AS share
FROM model_bar_scores
WHERE is_complete
GROUP BY model_id, features, cell, cell_no, output
