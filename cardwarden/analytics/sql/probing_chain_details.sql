-- uses: load_transaction_fact
WITH steps AS (
    SELECT *, row_number() OVER in_order AS position,
        lag(oper_result) OVER in_order = 'REJECT' AND lag(amt) OVER in_order > amt AS falls
    FROM load_transaction_fact
    WHERE card_num IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY card_num
        ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST,
            oper_type NULLS FIRST, terminal NULLS FIRST)
), runs AS (
    SELECT *, max(if(falls, NULL, position)) OVER (PARTITION BY card_num ORDER BY position) AS run
    FROM steps
)
SELECT card_num, e.trans_id, e.trans_date AS event_dt, e.amt, min(m.trans_date) AS started_at,
    arg_min(m.amt, m.position) AS first_amt, count(*) AS attempts
FROM runs e JOIN runs m USING (card_num, run)
WHERE e.oper_result = 'SUCCESS' AND m.trans_date >= e.trans_date - INTERVAL 20 MINUTE
GROUP BY card_num, run, e.trans_id, e.trans_date, e.amt
HAVING attempts >= 4
