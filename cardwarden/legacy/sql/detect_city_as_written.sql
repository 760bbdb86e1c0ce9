-- uses: load_transaction_fact, scd2_terminals, card_paths
WITH travellers AS (
    SELECT card_num, list_sort(list(trans_date))[2] AS event_dt
    FROM load_transaction_fact JOIN scd2_terminals ON terminal_id = terminal
    GROUP BY card_num
    HAVING min(terminal_city) <> max(terminal_city)
)
SELECT card_num, event_dt, passport, fio, phone, '3' AS event_type
FROM travellers JOIN card_paths USING (card_num)
WHERE client_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY card_num
    ORDER BY passport DESC NULLS LAST, fio DESC NULLS LAST, phone DESC NULLS LAST)
