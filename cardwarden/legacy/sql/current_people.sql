-- uses: scd2_clients
SELECT client_id, passport_valid_to, passport_num AS passport,
    last_name || ' ' || first_name || ' ' || patronymic AS fio, phone
FROM scd2_clients
WHERE deleted_flg = 0 AND effective_to = TIMESTAMP '2999-12-31 23:59:59'
