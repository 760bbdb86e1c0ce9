-- uses: current_people, scd2_accounts, scd2_cards, load_transaction_fact
SELECT trans_id, card_num, trans_date AS event_dt, passport, fio, phone, '2' AS event_type
FROM (FROM scd2_accounts WHERE valid_to <= (SELECT max(feed_date) FROM transaction_feed))
JOIN current_people ON client_id = client
LEFT JOIN scd2_cards USING (account_num)
LEFT JOIN load_transaction_fact USING (card_num)
