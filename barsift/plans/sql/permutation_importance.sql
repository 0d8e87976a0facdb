-- uses: model_cell_shares, model_cell_scores
SELECT
    own.model_id, own.features[place + 1] AS feature,
    round(sum(own.n_rows * other.share))::BIGINT AS n_rows,
    sum(own.share * other.share * (mixed.output != own.output)::INT) AS importance
FROM (SELECT *, unnest(range(len(features))) AS place FROM model_cell_shares) AS own
JOIN model_cell_shares AS other USING (model_id)
JOIN model_cell_scores AS mixed
    ON mixed.model_id = own.model_id
    AND mixed.cell_no = ((own.cell_no & ~(1 << place)) | (other.cell_no & (1 << place)))
WHERE task = 'classification'
GROUP BY ALL
