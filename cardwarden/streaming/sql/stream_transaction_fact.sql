-- uses: load_transaction_fact
SELECT * EXCLUDE (feed_date) FROM load_transaction_fact
