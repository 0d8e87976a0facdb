-- uses: known_names
SELECT
    model_id, family, task, features, target,
    count(*) OVER identity AS n_versions,
    len(terms)::INT AS n_terms,
    (
        task IN ('classification', 'regression')
        AND list_contains(targets, target)
        AND len(features) BETWEEN 1 AND 5 AND list_unique(features) = len(features) AND list_has_all(flags, features)
        AND isfinite(intercept)
        AND len(terms) = len([
            1 FOR term IN terms
            IF isfinite(term.weight)
                AND len(term.all_of) = len([1 FOR name IN term.all_of IF list_contains(features, name)])
                AND len(term.none_of) = len([1 FOR name IN term.none_of IF list_contains(features, name)])
        ])
    ) IS TRUE AS usable
FROM saved_models, known_names
WINDOW identity AS (PARTITION BY family, task, features, target)
QUALIFY model_id = max(model_id) OVER identity
