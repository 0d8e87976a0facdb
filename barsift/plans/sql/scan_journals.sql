-- uses: journal_lines
SELECT file_path, coalesce(verdict, 'ignored') AS status, combo, target, n_rows
FROM journal_files
LEFT JOIN (
    SELECT file_path, combo, target, count(fields) AS n_rows, CASE
        WHEN n_rows = 0 THEN 'empty'
        WHEN NOT list_has_all(header, ['prediction', target]) THEN 'no_columns'
        WHEN bool_and(
            len(fields) = len(header)
            AND prediction IN ('0', '1')
            AND regexp_full_match(return_text, '|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND (return_text = '' OR isfinite(try_cast(return_text AS DOUBLE)) IS TRUE)
        ) THEN 'ok'
        ELSE 'malformed'
    END AS verdict
    FROM journal_lines
    GROUP BY file_path, combo, target, header
) USING (file_path)
