WITH named AS (
    SELECT
        file_path,
        string_split(regexp_extract(file_path, '([^/]*)\.csv$', 1), '_') AS tokens,
        coalesce(array_to_string(tokens[:greatest(len(tokens) - 2, 0)], '_'), '') AS combo,
        array_to_string(tokens[greatest(len(tokens) - 1, 1):], '_') AS target,
        regexp_split_to_array(csv_text, '\r?\n') AS lines,
        string_split(lines[1], ',') AS header
    FROM journal_files
    WHERE ends_with(file_path, '.csv')
)
SELECT
    file_path, combo, target, header, fields,
    fields[list_position(header, 'prediction')] AS prediction,
    fields[list_position(header, target)] AS return_text
FROM named
LEFT JOIN (
    SELECT file_path, unnest([string_split(line, ',') FOR line IN lines[2:] IF line != '']) AS fields FROM named
) USING (file_path)
