SELECT rule_name, entry_id, origin, features, count(*) OVER (PARTITION BY rule_name) - 1 AS n_replaced
FROM rule_catalog
WHERE origin IN ('static', 'autogen', 'evolved')
QUALIFY row_number() OVER (
    PARTITION BY rule_name ORDER BY origin = 'evolved' DESC, origin = 'autogen' DESC, entry_id DESC
) = 1
