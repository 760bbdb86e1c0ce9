-- uses: staged_clients
SELECT * EXCLUDE (feed_date), feed_date AS last_seen
FROM staged_clients
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY client_id)
