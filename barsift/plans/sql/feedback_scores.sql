-- uses: journal_lines, scan_journals
SELECT
    file_path, combo, target,
    count(signal_return) AS total_signals,
    coalesce(avg((signal_return > 1e-2)::INT), 0) AS success_rate,
    avg(signal_return) AS avg_return
FROM (SELECT *, if(prediction = '1', try_cast(return_text AS DOUBLE), NULL) AS signal_return FROM journal_lines)
WHERE file_path IN (SELECT file_path FROM scan_journals WHERE status = 'ok')
GROUP BY ALL
