-- uses: ingest_bar_files
SELECT
    symbol, bar_time, file_id, line_no,
    count(*) OVER (PARTITION BY symbol, bar_time) AS n_versions,
    * EXCLUDE (symbol, bar_time, file_id, line_no)
FROM ingest_bar_files
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY file_id DESC, line_no DESC) = 1
