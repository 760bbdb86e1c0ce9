-- uses: checked_transactions
SELECT transaction_id AS trans_id, try_cast(transaction_date AS TIMESTAMP) AS trans_date, card_num,
    oper_type, try_cast(replace(amount, ',', '.') AS DECIMAL(10, 2)) AS amt, oper_result, terminal,
    feed_date
FROM checked_transactions
WHERE reason IS NULL
