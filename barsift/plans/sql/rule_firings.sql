-- uses: holding_features, valid_rules
SELECT rule_name, combo, status, symbol, bar_time, is_complete
FROM holding_features JOIN valid_rules ON combo IS NOT NULL AND list_has_all(holding, features)
