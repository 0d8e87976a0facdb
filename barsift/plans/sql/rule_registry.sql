-- uses: repair_log_keys, valid_rules, known_names
WITH combos AS (
    SELECT combo FROM repair_log_keys
    UNION SELECT combo FROM shap_features
    UNION SELECT combo FROM combo_history
    UNION SELECT combo FROM tuning_runs
    UNION SELECT combo FROM valid_rules WHERE combo IS NOT NULL
),
spelling AS (
    SELECT flags, '(' || array_to_string(list_reverse_sort(flags || numbers), '|') || ')_' AS name FROM known_names
)
SELECT
    combo,
    if(regexp_full_match(combo || '_', '(' || name || ')+'), regexp_extract_all(combo || '_', name, 1), NULL)
        AS features,
    CASE WHEN features IS NULL THEN 'unknown' WHEN list_has_all(flags, features) THEN 'flags' ELSE 'numeric' END
        AS status,
    coalesce(names, []) AS rule_names,
    coalesce(n, 0) AS n_results
FROM spelling, combos
LEFT JOIN (SELECT combo, list(rule_name ORDER BY rule_name) AS names FROM valid_rules GROUP BY combo) USING (combo)
LEFT JOIN (SELECT combo, count(*) AS n FROM repair_log_keys GROUP BY combo) USING (combo)
