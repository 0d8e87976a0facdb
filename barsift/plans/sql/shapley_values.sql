-- uses: model_cell_shares, model_cell_scores
WITH worths AS (
    SELECT own.model_id, own.cell_no, known, sum(other.share * mixed.output) AS worth
    FROM (SELECT *, unnest(range(1 << len(features))) AS known FROM model_cell_shares) AS own
    JOIN model_cell_shares AS other USING (model_id)
    JOIN model_cell_scores AS mixed
        ON mixed.model_id = own.model_id AND mixed.cell_no = ((own.cell_no & known) | (other.cell_no & ~known))
    GROUP BY ALL
)
SELECT
    model_id, cell, features[place + 1] AS feature, n_rows, output AS prediction,
    any_value(lacking.worth) FILTER (lacking.known = 0) AS base_value,
    sum(
        (joined.worth - lacking.worth)
        * gamma(bit_count(lacking.known) + 1) * gamma(len(features) - bit_count(lacking.known))
        / gamma(len(features) + 1)
    ) AS shap_value
FROM (SELECT *, unnest(range(len(features))) AS place FROM model_cell_shares)
JOIN worths AS lacking USING (model_id, cell_no)
JOIN worths AS joined USING (model_id, cell_no)
WHERE lacking.known & (1 << place) = 0 AND joined.known = lacking.known + (1 << place)
GROUP BY ALL
