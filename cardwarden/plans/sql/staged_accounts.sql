-- The winning row of each key in each snapshot.
SELECT account AS account_num, valid_to, client, create_dt, update_dt, feed_date
FROM account_snapshots
WHERE account IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY account, feed_date
    ORDER BY update_dt DESC NULLS LAST, valid_to DESC NULLS LAST, client DESC NULLS LAST,
    create_dt DESC NULLS LAST)
