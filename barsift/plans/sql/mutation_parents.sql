-- uses: logged_results
SELECT row_number() OVER (ORDER BY best_accuracy DESC, combo)::INT AS rank_no, *
FROM (
    SELECT combo, max(accuracy) AS best_accuracy, features
    FROM logged_results
    WHERE kept = 1 AND accuracy >= 0.65
    GROUP BY ALL
)
QUALIFY rank_no <= 10
