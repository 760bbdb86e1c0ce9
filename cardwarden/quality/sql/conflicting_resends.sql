-- uses: load_transaction_fact
SELECT trans_id, count(*) AS versions, min(feed_date) AS first_feed, max(feed_date) AS last_feed,
    min(amt) AS min_amt, max(amt) AS max_amt,
    concat_ws(',',
        if(count(DISTINCT [trans_date]) > 1, 'trans_date', NULL),
        if(count(DISTINCT [card_num]) > 1, 'card_num', NULL),
        if(count(DISTINCT [oper_type]) > 1, 'oper_type', NULL),
        if(count(DISTINCT [amt]) > 1, 'amt', NULL),
        if(count(DISTINCT [oper_result]) > 1, 'oper_result', NULL),
        if(count(DISTINCT [terminal]) > 1, 'terminal', NULL)) AS differing
FROM load_transaction_fact
WHERE trans_id IS NOT NULL
GROUP BY trans_id
HAVING versions > 1
