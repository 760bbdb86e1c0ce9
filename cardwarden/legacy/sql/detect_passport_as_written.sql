-- uses: current_people, scd2_accounts, scd2_cards, load_transaction_fact, load_blacklist_fact
WITH suspects AS (
    FROM current_people WHERE passport_valid_to <= (SELECT max(feed_date) FROM transaction_feed)
    UNION
    FROM current_people SEMI JOIN load_blacklist_fact ON passport_num = passport
)
SELECT trans_id, card_num, trans_date AS event_dt, passport, fio, phone, '1' AS event_type
FROM load_transaction_fact
JOIN scd2_cards USING (card_num)
JOIN scd2_accounts USING (account_num)
JOIN suspects ON client_id = client
