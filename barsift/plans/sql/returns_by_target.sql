-- uses: forward_returns
SELECT *
FROM forward_returns UNPIVOT INCLUDE NULLS (
    realised_return FOR target IN (return_5m, return_15m, return_30m, return_60m, return_240m, return_1440m)
)
