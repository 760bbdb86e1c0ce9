-- The days of the terminal feed, up to the first without transactions or without a blacklist.
SELECT feed_date AS run_day
FROM (SELECT DISTINCT feed_date FROM terminal_snapshots)
QUALIFY bool_and(
    feed_date IN (SELECT feed_date FROM transaction_feed)
    AND feed_date IN (SELECT feed_date FROM blacklist_feed)) OVER (ORDER BY feed_date)
