-- uses: finished_searches, logged_results
SELECT
    run.id, run.combo, run.target,
    coalesce(max(accuracy), 0) AS score_before, score_after,
    coalesce(max(shap_quality), 0) AS shap_before, shap_after,
    if(score_after > score_before + 1e-2 AND shap_after > shap_before + 5e-3, 1, 0) AS kept
FROM finished_searches AS run
LEFT JOIN logged_results AS result
    ON result.combo = run.combo AND result.target = run.target AND result.kept = 1 AND result.logged_at < run.logged_at
GROUP BY run.id, run.combo, run.target, score_after, shap_after
