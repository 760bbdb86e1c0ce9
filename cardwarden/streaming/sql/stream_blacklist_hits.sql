-- uses: enrich_transactions, load_blacklist_fact
SELECT trans_id, card_num, trans_date AS event_dt, amt, client_id, passport, entry_dt
FROM enrich_transactions
JOIN (SELECT passport_num, min(entry_dt) AS entry_dt FROM load_blacklist_fact GROUP BY ALL)
    ON passport_num = passport AND entry_dt <= trans_date::DATE
