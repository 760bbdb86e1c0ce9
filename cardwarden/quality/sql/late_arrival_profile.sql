-- uses: load_transaction_fact
SELECT feed_date, trans_date::DATE AS event_day, (feed_date - trans_date::DATE)::INT AS delay_days,
    count(*) AS operations, count(DISTINCT card_num) AS cards, min(trans_date) AS first_time,
    max(trans_date) AS last_time
FROM load_transaction_fact
GROUP BY ALL
