"""DuckDB reference queries that tests compare job output against, covering what plain SQL can express."""

_WORDS_SQL = r"""
SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
"""

TEXT_METRICS_SQL = rf"""
WITH texts AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM placed QUALIFY place + 7 <= n
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id),
lines AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lines LEFT JOIN covered USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING) AS run
    FROM placed
),
judged AS (
    SELECT doc_id, place, word, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY run) AS later FROM windows
),
marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

URL_RULE_MATCHES_SQL = """
WITH parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""
