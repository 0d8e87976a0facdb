-- uses: returns_by_target
SELECT
    symbol, target,
    count(realised_return) AS n_labelled,
    count(*) - n_labelled AS n_missing,
    count(*) FILTER (realised_return > 0) AS n_up,
    count(*) FILTER (realised_return = 0) AS n_flat,
    greatest(n_up, n_labelled - n_up) / nullif(n_labelled, 0) AS majority_share
FROM returns_by_target
GROUP BY symbol, target
