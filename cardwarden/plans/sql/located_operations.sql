-- Each operation with the type and city that its terminal had at the time.
-- uses: load_transaction_fact, scd2_terminals
SELECT o.* EXCLUDE (feed_date), t.terminal_type, t.terminal_city
FROM load_transaction_fact o
LEFT JOIN (FROM scd2_terminals WHERE deleted_flg = 0) t
    ON t.terminal_id = o.terminal AND o.trans_date BETWEEN t.effective_from AND t.effective_to
