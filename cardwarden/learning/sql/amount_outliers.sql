-- Amounts are taken in cents, where floating-point halves and quarters are exact.
-- uses: load_transaction_fact
WITH spending AS (
    SELECT *, (amt * 100)::DOUBLE AS cents FROM load_transaction_fact WHERE amt > 0
), baselines AS (
    SELECT card_num, median(cents) AS usual, mad(cents) AS deviation
    FROM spending
    WHERE trans_date < DATE '2024-03-02' AND oper_result = 'SUCCESS'
    GROUP BY card_num
    HAVING count(*) >= 5
)
SELECT trans_id, card_num, trans_date, amt, usual / 100 AS usual_amt, deviation / 100 AS spread
FROM spending JOIN baselines USING (card_num)
WHERE trans_date >= DATE '2024-03-02' AND cents - usual > 10 * greatest(deviation, 100)
