-- uses: daily_journal
SELECT * EXCLUDE (avg_predicted_return) FROM daily_journal
