-- uses: rule_stats
SELECT
    target,
    row_number() OVER (PARTITION BY target ORDER BY round(avg_accuracy, 9) DESC, round(avg_shap, 9) DESC, combo)::INT
        AS rank_no,
    combo, uses, avg_accuracy, avg_shap
FROM rule_stats
WHERE uses >= 3 AND round(avg_accuracy, 9) >= 0.52 AND round(avg_shap, 9) >= 0.15
QUALIFY rank_no <= 3
