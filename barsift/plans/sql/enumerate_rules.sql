-- uses: flag_set_supports
SELECT combo, features, n_flags, support, support >= 10 AS trainable
FROM flag_set_supports
WHERE n_flags BETWEEN 2 AND 4
