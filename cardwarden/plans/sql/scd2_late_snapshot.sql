-- The full account history, compared with the one built without the second snapshot.
-- uses: staged_accounts, scd2_accounts
WITH punctual_days AS (
    SELECT feed_date FROM account_snapshots GROUP BY feed_date
    QUALIFY row_number() OVER (ORDER BY feed_date) <> 2
), states AS (
    SELECT account_num, feed_date,
        if(s.account_num IS NULL, NULL, struct_pack(valid_to, client)) AS state
    FROM (SELECT account_num, min(feed_date) AS first_seen FROM staged_accounts GROUP BY ALL)
    JOIN punctual_days ON feed_date >= first_seen
    LEFT JOIN staged_accounts s USING (account_num, feed_date)
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY account_num ORDER BY feed_date) AS previous
    FROM states
    QUALIFY state IS DISTINCT FROM previous
), earlier AS (
    SELECT account_num, unnest(coalesce(state, previous)), (state IS NULL)::INT,
        if(row_number() OVER by_date = 1, TIMESTAMP '1900-01-01', feed_date::TIMESTAMP),
        coalesce(lead(feed_date) OVER by_date - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31 23:59:59')
    FROM changes
    WINDOW by_date AS (PARTITION BY account_num ORDER BY feed_date)
)
SELECT *, true AS corrected FROM (FROM scd2_accounts EXCEPT FROM earlier)
UNION ALL
SELECT *, false FROM (FROM scd2_accounts INTERSECT FROM earlier)
