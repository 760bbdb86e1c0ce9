-- uses: checked_transactions, stage_transactions, load_transaction_fact
WITH counted AS (
    SELECT feed_date, count(*) AS delivered, count(reason) AS refused,
        (SELECT count(DISTINCT s) FROM stage_transactions s WHERE s.feed_date = c.feed_date)
            AS operations,
        (SELECT count(*) FROM load_transaction_fact f WHERE f.feed_date = c.feed_date) AS loaded,
        (SELECT sum(amt) FROM load_transaction_fact f WHERE f.feed_date = c.feed_date) AS total
    FROM checked_transactions c
    GROUP BY feed_date
)
SELECT feed_date, delivered, refused, delivered - refused - operations AS repeated,
    operations - loaded AS known, loaded, coalesce(total, 0)::DECIMAL(20, 2) AS loaded_amt
FROM counted
