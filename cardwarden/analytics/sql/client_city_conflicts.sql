-- uses: enrich_transactions
WITH owned AS (
    SELECT *, date_trunc('hour', trans_date) AS hour_start
    FROM enrich_transactions
    WHERE client_id IS NOT NULL AND terminal_city IS NOT NULL
)
SELECT o.client_id, o.card_num, o.trans_id, o.trans_date AS event_dt, o.terminal_city,
    count(*) AS witnesses, min(date_diff('second', w.trans_date, o.trans_date)) AS gap_seconds
FROM (SELECT *, unnest([hour_start, hour_start - INTERVAL 1 HOUR]) AS searched FROM owned) o
JOIN owned w ON w.client_id = o.client_id AND w.hour_start = o.searched
WHERE w.card_num <> o.card_num AND w.terminal_city <> o.terminal_city
    AND date_diff('second', w.trans_date, o.trans_date) BETWEEN 0 AND 3600
GROUP BY o.client_id, o.card_num, o.trans_id, o.trans_date, o.terminal_city, o.oper_type, o.amt,
    o.oper_result, o.terminal
