SELECT * REPLACE (
    if(isfinite(score_after), score_after, NULL) AS score_after,
    if(isfinite(shap_after), shap_after, NULL) AS shap_after
)
FROM tuning_runs
