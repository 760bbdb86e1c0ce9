-- uses: staged_cards
SELECT * EXCLUDE (feed_date), feed_date AS last_seen
FROM staged_cards
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY card_num)
