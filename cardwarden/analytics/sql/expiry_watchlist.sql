-- uses: scd2_clients, scd2_accounts, enrich_transactions
WITH clients AS (
    FROM scd2_clients WHERE deleted_flg = 0 AND year(effective_to) = 2999
), documents AS (
    SELECT 'passport' AS kind, client_id AS business_key, p.passport_valid_to AS ends_on, p.phone,
        trans_date
    FROM clients p LEFT JOIN enrich_transactions USING (client_id)
    UNION ALL
    SELECT 'contract', account_num, a.valid_to, p.phone, trans_date
    FROM scd2_accounts a
    LEFT JOIN clients p ON p.client_id = a.client
    LEFT JOIN enrich_transactions USING (account_num)
    WHERE a.deleted_flg = 0 AND year(a.effective_to) = 2999
)
SELECT kind, business_key, ends_on, phone, count(trans_date) AS operations,
    max(trans_date) AS last_used
FROM documents
WHERE ends_on - (SELECT max(feed_date) FROM transaction_feed) BETWEEN 1 AND 30
GROUP BY ALL
