-- uses: known_names
SELECT
    mask,
    [flags[place + 1] FOR place IN range(22) IF (mask >> place) & 1 = 1] AS features,
    array_to_string(features, '_') AS combo,
    len(features)::INT AS n_flags
FROM (SELECT range AS mask FROM range(1 << 22) WHERE bit_count(range) BETWEEN 1 AND 5), known_names
