SELECT card_num, account_num, nullif(count(card_num) OVER (PARTITION BY card_num), 0) AS active_rows
FROM legacy_card_history
WHERE deleted_flg = 0 AND TIMESTAMP '2024-02-01' BETWEEN effective_from AND effective_to
