-- uses: known_names
WITH keys AS (
    SELECT
        id,
        list_contains(targets, 'return_' || target)
            AND (combo = 'return_' || target OR ends_with(combo, '_return_' || target)) AS repaired,
        if(repaired, regexp_replace(combo, '_?return_\d+m$', ''), combo) AS rule,
        if(repaired, 'return_' || target, target) AS full_target,
        '(' || array_to_string(flags, '|') || ')_' AS flag
    FROM meta, known_names
)
SELECT
    id, rule AS combo, full_target AS target, repaired,
    if(regexp_full_match(rule || '_', '(' || flag || ')+'), regexp_extract_all(rule || '_', flag, 1), NULL) AS features
FROM keys
