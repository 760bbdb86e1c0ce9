-- uses: flagged_operations
WITH marked AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date)
        > INTERVAL 1 HOUR AS opens
    FROM flagged_operations
    WHERE client_id IS NOT NULL AND len(event_types) > 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY trans_date) AS episode
    FROM marked
)
SELECT client_id, min(trans_date) AS opened_at, max(trans_date) AS closed_at,
    count(*) AS operations, count(DISTINCT card_num) AS cards,
    array_to_string(list_sort(list_distinct(flatten(list(event_types)))), ',') AS event_types,
    sum(if(oper_result = 'SUCCESS', amt, 0))::DECIMAL(20, 2) AS success_amt
FROM numbered
GROUP BY client_id, episode
