-- uses: fraud_findings
SELECT DISTINCT * EXCLUDE (trans_id, card_num),
    (SELECT max(feed_date) FROM transaction_feed) AS report_dt
FROM fraud_findings
