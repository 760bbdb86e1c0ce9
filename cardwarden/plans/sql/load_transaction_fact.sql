-- uses: stage_transactions
SELECT * EXCLUDE (feed_date), min(feed_date) AS feed_date FROM stage_transactions GROUP BY ALL
