-- uses: scd2_cards, scd2_accounts, scd2_clients, load_blacklist_fact
SELECT client_id, passport_num AS passport, count(DISTINCT a.account_num) AS accounts,
    count(DISTINCT a.account_num) FILTER (valid_to <= DATE '2024-02-29') AS ended_accounts,
    count(card_num) AS cards,
    CASE
        WHEN passport_num IN (
            SELECT passport_num FROM load_blacklist_fact WHERE entry_dt <= DATE '2024-02-29')
            THEN 'blacklisted'
        WHEN passport_valid_to <= DATE '2024-02-29' THEN 'expired'
        ELSE 'valid'
    END AS passport_status
FROM scd2_clients p
LEFT JOIN scd2_accounts a ON client = client_id AND a.deleted_flg = 0
    AND TIMESTAMP '2024-02-29 12:00:00' BETWEEN a.effective_from AND a.effective_to
LEFT JOIN scd2_cards c ON c.account_num = a.account_num AND c.deleted_flg = 0
    AND TIMESTAMP '2024-02-29 12:00:00' BETWEEN c.effective_from AND c.effective_to
WHERE p.deleted_flg = 0
    AND TIMESTAMP '2024-02-29 12:00:00' BETWEEN p.effective_from AND p.effective_to
GROUP BY client_id, passport_num, passport_valid_to
