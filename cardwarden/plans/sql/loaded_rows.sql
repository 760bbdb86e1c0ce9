-- One row per stored row of a history or fact, with the delivery that added it.
-- uses: card_versions, account_versions, client_versions, terminal_versions
-- uses: load_transaction_fact, load_blacklist_fact
SELECT 'DWH_DIM_CARDS_HIST' AS tbl_name, feed_date FROM card_versions
UNION ALL SELECT 'DWH_DIM_ACCOUNTS_HIST', feed_date FROM account_versions
UNION ALL SELECT 'DWH_DIM_CLIENTS_HIST', feed_date FROM client_versions
UNION ALL SELECT 'DWH_DIM_TERMINALS_HIST', feed_date FROM terminal_versions
UNION ALL SELECT 'DWH_FACT_TRANSACTIONS', feed_date FROM load_transaction_fact
UNION ALL SELECT 'DWH_FACT_PASSPORT_BLACKLIST', feed_date FROM load_blacklist_fact
