WITH delivered_rows AS (
    SELECT 'cards' AS dimension, feed_date, card_num AS key,
        dense_rank() OVER (ORDER BY s) AS variant
    FROM card_snapshots s
    UNION ALL
    SELECT 'accounts', feed_date, account, dense_rank() OVER (ORDER BY s) FROM account_snapshots s
    UNION ALL
    SELECT 'clients', feed_date, client_id, dense_rank() OVER (ORDER BY s) FROM client_snapshots s
    UNION ALL
    SELECT 'terminals', feed_date, terminal_id, dense_rank() OVER (ORDER BY s)
    FROM terminal_snapshots s
)
SELECT dimension, feed_date, count(*) AS delivered, count(*) - count(key) AS keyless,
    count(key) - count(DISTINCT variant) FILTER (key IS NOT NULL) AS repeats,
    count(DISTINCT variant) FILTER (key IS NOT NULL) - count(DISTINCT key) AS conflicts,
    count(DISTINCT key) AS staged
FROM delivered_rows
GROUP BY dimension, feed_date
