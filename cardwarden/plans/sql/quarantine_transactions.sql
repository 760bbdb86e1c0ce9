-- uses: checked_transactions
SELECT * FROM checked_transactions WHERE reason IS NOT NULL
