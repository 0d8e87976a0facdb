-- uses: merge_rules, known_names
SELECT
    rule_name, features,
    CASE
        WHEN coalesce(len(features), 0) = 0 THEN 'empty'
        WHEN n_unknown > 0 THEN 'unknown'
        WHEN list_has_all(flags, features) THEN 'flags'
        ELSE 'numeric'
    END AS status,
    n_unknown,
    if(status IN ('flags', 'numeric'), array_to_string(features, '_'), NULL) AS combo
FROM (
    SELECT *, coalesce(len([1 FOR name IN features IF list_contains(flags || numbers, name) IS NOT TRUE]), 0)::INT
        AS n_unknown
    FROM merge_rules, known_names
)
