-- uses: known_names
SELECT
    id, combo, target, kept, logged_at,
    if(isfinite(accuracy), accuracy, NULL) AS accuracy,
    if(isfinite(shap_quality), shap_quality, NULL) AS shap_quality,
    list_contains(targets, target) AS has_known_target,
    if(regexp_full_match(combo || '_', '(' || flag || ')+'), regexp_extract_all(combo || '_', flag, 1), NULL)
        AS features
FROM meta, (SELECT *, '(' || array_to_string(flags, '|') || ')_' AS flag FROM known_names)
