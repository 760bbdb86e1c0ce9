-- uses: load_transaction_fact, card_paths
WITH chains AS (
    SELECT *, list(amt) OVER last_four AS amounts
    FROM load_transaction_fact
    WINDOW last_four AS (
        PARTITION BY card_num
        ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST,
            oper_type NULLS FIRST, terminal NULLS FIRST
        ROWS 3 PRECEDING)
    QUALIFY list(oper_result) OVER last_four = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
        AND min(trans_date) OVER last_four >= trans_date - INTERVAL 20 MINUTE
)
SELECT trans_id, card_num, trans_date AS event_dt, passport, fio, phone, '4' AS event_type
FROM chains LEFT JOIN card_paths USING (card_num)
WHERE ((amt < amounts[1])::INT < amounts[2])::INT < amounts[3]
