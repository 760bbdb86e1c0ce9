-- uses: staged_accounts
SELECT * EXCLUDE (feed_date), feed_date AS last_seen
FROM staged_accounts
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY account_num)
