-- The winning row of each key in each snapshot.
SELECT card_num, account AS account_num, create_dt, update_dt, feed_date
FROM card_snapshots
WHERE card_num IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY card_num, feed_date
    ORDER BY update_dt DESC NULLS LAST, account DESC NULLS LAST, create_dt DESC NULLS LAST)
