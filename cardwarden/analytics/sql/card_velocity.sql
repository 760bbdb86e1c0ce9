-- uses: load_transaction_fact
SELECT trans_id, card_num, trans_date, amt, count(*) OVER last_hour AS ops_1h,
    (sum(if(oper_result = 'SUCCESS', amt, 0)) OVER last_hour)::DECIMAL(20, 2) AS success_amt_1h,
    count(*) FILTER (oper_result = 'REJECT') OVER (by_time RANGE INTERVAL 20 MINUTE PRECEDING)
        AS rejects_20m,
    date_diff('second', max(trans_date) OVER (
        by_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), trans_date)
        AS idle_seconds
FROM load_transaction_fact
WHERE card_num IS NOT NULL
WINDOW by_time AS (PARTITION BY card_num ORDER BY trans_date),
    last_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING)
