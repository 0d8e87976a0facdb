-- uses: logged_results
SELECT combo, target, count(*) AS uses, avg(accuracy) AS avg_accuracy, avg(shap_quality) AS avg_shap
FROM logged_results
WHERE kept = 1
GROUP BY ALL
