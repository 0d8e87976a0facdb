-- uses: logged_results
SELECT row_number() OVER (ORDER BY best_accuracy DESC NULLS LAST, combo, target)::INT AS rank_no, *
FROM (SELECT combo, target, max(accuracy) AS best_accuracy FROM logged_results WHERE kept = 1 GROUP BY ALL)
QUALIFY rank_no <= 10
