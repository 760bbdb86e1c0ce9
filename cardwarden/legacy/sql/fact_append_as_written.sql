-- uses: stage_transactions
SELECT *
FROM stage_transactions
QUALIFY (trans_id || card_num || oper_type || oper_result || terminal) IS NULL
    OR feed_date = min(feed_date) OVER (
        PARTITION BY trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal)
