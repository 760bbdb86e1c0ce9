-- uses: flagged_operations
WITH typed AS (
    SELECT *, trans_date::DATE AS event_day, unnest(event_types || ['all']) AS event_type
    FROM (SELECT *, count(*) OVER (PARTITION BY trans_date::DATE) AS on_day FROM flagged_operations)
    WHERE len(event_types) > 0
)
SELECT event_day, event_type, count(*) AS operations, count(DISTINCT card_num) AS cards,
    count(DISTINCT client_id) AS clients,
    sum(if(oper_result = 'SUCCESS', amt, 0))::DECIMAL(20, 2) AS success_amt,
    count(*) / max(on_day) AS flagged_share
FROM typed
GROUP BY event_day, event_type
