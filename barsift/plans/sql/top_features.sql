-- uses: logged_importances
WITH ranked AS (
    SELECT
        combo, target,
        row_number() OVER (PARTITION BY combo, target ORDER BY importance DESC NULLS LAST, feature)::INT AS rank_no,
        feature, importance
    FROM logged_importances
    WHERE is_current
)
SELECT *
FROM ranked
JOIN (
    SELECT combo, target, string_agg(feature, ' + ' ORDER BY rank_no) AS top_label
    FROM ranked
    WHERE rank_no <= 3
    GROUP BY ALL
) USING (combo, target)
WHERE rank_no <= 5
