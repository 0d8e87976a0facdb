-- uses: training_table, holding_features, valid_rules
SELECT
    rule_name, symbol, bar_time,
    open_price, high_price, low_price, close_price, volume, ema_8, ema_21, orb_high, orb_low,
    list_has_all(holding, features)::INT AS signal,
    if(signal = 1, close_price, NULL) AS signal_price
FROM (SELECT * FROM training_table QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) <= 300)
JOIN holding_features USING (symbol, bar_time)
JOIN valid_rules ON combo IS NOT NULL
