WITH lines AS (
    SELECT
        file_id, symbol,
        string_split(all_lines[1], ',') AS header,
        generate_subscripts(all_lines, 1)::INT AS line_no,
        string_split(unnest(all_lines), ',') AS fields
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS all_lines FROM bar_files)
), named AS (
    SELECT
        file_id, line_no, symbol,
        fields[list_position(header, 'Datetime')] AS time_text,
        [fields[list_position(header, name)] FOR name IN names] AS texts,
        [if(text IN ('', 'NaN', 'nan', 'NA', 'null'), NULL, text) FOR text IN texts] AS given,
        [try_cast(text AS DOUBLE) FOR text IN given] AS v
    FROM lines, (
        SELECT [
            'Open', 'High', 'Low', 'Close', 'Volume', 'EMA_8', 'EMA_21', 'EMA_90', 'EMA_200', 'VWAP', 'RSI', 'MACD',
            'MACD_signal', 'orbHigh', 'orbLow', 'premarketHigh', 'premarketLow', 'hour', 'minute', 'return_15m'
        ] AS names
    )
    WHERE list_has_all(header, names) AND len(fields) = len(header)
)
SELECT
    file_id, line_no, symbol, try_cast(time_text AS TIMESTAMP) AS bar_time,
    v[1] AS open_price, v[2] AS high_price, v[3] AS low_price, v[4] AS close_price, try_cast(v[5] AS BIGINT) AS volume,
    v[6] AS ema_8, v[7] AS ema_21, v[8] AS ema_90, v[9] AS ema_200, v[10] AS vwap,
    v[11] AS rsi, v[12] AS macd, v[13] AS macd_signal,
    v[14] AS orb_high, v[15] AS orb_low, v[16] AS premarket_high, v[17] AS premarket_low,
    try_cast(v[18] AS INT) AS bar_hour, try_cast(v[19] AS INT) AS bar_minute, v[20] AS return_15m
FROM named
WHERE strftime(bar_time, '%Y-%m-%d %H:%M:%S') = time_text
    AND list_bool_and([regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR text IN given]) IS NOT FALSE
    AND list_bool_and([isfinite(number) FOR number IN v]) IS NOT FALSE
    AND (volume = v[5] AND bar_hour = v[18] AND bar_minute = v[19]) IS NOT FALSE
