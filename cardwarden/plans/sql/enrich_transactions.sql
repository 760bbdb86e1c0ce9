-- uses: located_operations, scd2_cards, scd2_accounts, scd2_clients
SELECT o.trans_id, o.trans_date, o.card_num, o.oper_type, o.amt, o.oper_result, o.terminal,
    c.account_num, a.valid_to, p.client_id, p.passport_num AS passport, p.passport_valid_to,
    p.last_name || ' ' || p.first_name || ' ' || p.patronymic AS fio, p.phone,
    o.terminal_type, o.terminal_city
FROM located_operations o
LEFT JOIN (FROM scd2_cards WHERE deleted_flg = 0) c
    ON c.card_num = o.card_num AND o.trans_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN (FROM scd2_accounts WHERE deleted_flg = 0) a
    ON a.account_num = c.account_num AND o.trans_date BETWEEN a.effective_from AND a.effective_to
LEFT JOIN (FROM scd2_clients WHERE deleted_flg = 0) p
    ON p.client_id = a.client AND o.trans_date BETWEEN p.effective_from AND p.effective_to
