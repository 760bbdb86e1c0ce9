-- uses: staged_cards, staged_accounts, staged_clients, stage_snapshots
WITH staged AS (
    SELECT 'cards' AS dimension, feed_date, card_num AS key,
        [account_num, create_dt::TEXT, update_dt::TEXT] AS cells
    FROM staged_cards
    UNION ALL
    SELECT 'accounts', feed_date, account_num,
        [valid_to::TEXT, client, create_dt::TEXT, update_dt::TEXT]
    FROM staged_accounts
    UNION ALL
    SELECT 'clients', feed_date, client_id, [] FROM staged_clients
), days AS (
    SELECT dimension, feed_date, lag(feed_date) OVER (PARTITION BY dimension ORDER BY feed_date)
        AS previous_date
    FROM stage_snapshots
    WHERE dimension <> 'terminals'
), compared AS (
    SELECT d.dimension, d.feed_date, n.key, o.key AS old_key,
        n.cells IS DISTINCT FROM o.cells AS differs,
        CASE d.dimension
            WHEN 'cards' THEN list_bool_or([p[1] = p[2] FOR p IN list_zip(n.cells, o.cells)])
            WHEN 'accounts' THEN list_bool_or([p[1] <> p[2] FOR p IN list_zip(n.cells, o.cells)])
            ELSE true END IS TRUE AS passes
    FROM days d
    LEFT JOIN staged n USING (dimension, feed_date)
    LEFT JOIN staged o
        ON o.dimension = d.dimension AND o.feed_date = previous_date AND o.key = n.key
)
SELECT dimension, feed_date, count(key) - count(old_key) AS not_matched,
    count(old_key) FILTER (passes) AS matched,
    count(old_key) FILTER (differs AND NOT passes) AS missed
FROM compared
GROUP BY dimension, feed_date
