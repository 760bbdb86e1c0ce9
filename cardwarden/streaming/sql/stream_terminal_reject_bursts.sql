-- uses: load_transaction_fact
WITH periods AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(unnest([0, 10]))
        AS period_start
    FROM load_transaction_fact
    WHERE terminal IS NOT NULL
)
SELECT terminal, period_start, count(*) AS operations,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    (sum(amt) FILTER (oper_result = 'REJECT'))::DECIMAL(20, 2) AS rejected_amt
FROM periods
GROUP BY terminal, period_start
HAVING rejects >= 3
