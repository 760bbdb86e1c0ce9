SELECT transaction_id AS trans_id, is_fraud AS label
FROM fraud_reviews
WHERE is_fraud IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_on DESC, is_fraud DESC) = 1
