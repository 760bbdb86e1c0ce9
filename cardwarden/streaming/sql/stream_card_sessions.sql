-- uses: load_transaction_fact
WITH marked AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)
        > INTERVAL 20 MINUTE AS opens
    FROM load_transaction_fact
    WHERE card_num IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS episode
    FROM marked
)
SELECT card_num, min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS operations,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    sum(if(oper_result = 'SUCCESS', amt, 0))::DECIMAL(20, 2) AS success_amt
FROM numbered
GROUP BY card_num, episode
