-- uses: load_transaction_fact, scd2_cards, scd2_accounts, scd2_clients, scd2_terminals
WITH current_accounts AS (
    FROM scd2_accounts WHERE deleted_flg = 0 AND year(effective_to) = 2999
), orphaned AS (
    SELECT 'transaction_card' AS link, card_num AS missing_key,
        card_num IN (SELECT card_num FROM scd2_cards) AS ever_known
    FROM load_transaction_fact o
    ANTI JOIN scd2_cards c ON c.card_num = o.card_num AND deleted_flg = 0
        AND trans_date BETWEEN effective_from AND effective_to
    UNION ALL
    SELECT 'transaction_terminal', terminal, terminal IN (SELECT terminal_id FROM scd2_terminals)
    FROM load_transaction_fact
    ANTI JOIN scd2_terminals ON terminal_id = terminal AND deleted_flg = 0
        AND trans_date BETWEEN effective_from AND effective_to
    UNION ALL
    SELECT 'card_account', account_num, account_num IN (SELECT account_num FROM scd2_accounts)
    FROM scd2_cards ANTI JOIN current_accounts USING (account_num)
    WHERE deleted_flg = 0 AND year(effective_to) = 2999
    UNION ALL
    SELECT 'account_client', client, client IN (SELECT client_id FROM scd2_clients)
    FROM current_accounts
    ANTI JOIN scd2_clients p ON client_id = client AND p.deleted_flg = 0
        AND year(p.effective_to) = 2999
)
SELECT link, missing_key, count(*) AS orphans, ever_known
FROM orphaned
WHERE missing_key IS NOT NULL
GROUP BY ALL
