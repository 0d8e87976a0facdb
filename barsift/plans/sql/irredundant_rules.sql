-- uses: flag_set_supports
SELECT whole.combo, whole.n_flags, whole.support
FROM (SELECT *, unnest([1 << place FOR place IN range(22)]) AS flag FROM flag_set_supports) AS whole
JOIN flag_set_supports AS part ON part.mask = whole.mask - flag AND whole.mask & flag != 0
WHERE whole.support >= 10
GROUP BY ALL
HAVING whole.support < min(part.support)
