-- Every path from a card version through any account version to any client version.
-- uses: scd2_cards, scd2_accounts, scd2_clients
SELECT card_num, client_id, passport_num AS passport,
    last_name || ' ' || first_name || ' ' || patronymic AS fio, phone
FROM scd2_cards
LEFT JOIN scd2_accounts USING (account_num)
LEFT JOIN scd2_clients ON client_id = client
