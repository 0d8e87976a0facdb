-- uses: logged_results
SELECT DISTINCT combo, target, 'meta_' || combo || '_' || target AS rule_name, features
FROM logged_results
WHERE kept = 1 AND accuracy >= 0.52 AND shap_quality >= 0.15 AND has_known_target AND len(features) BETWEEN 2 AND 4
