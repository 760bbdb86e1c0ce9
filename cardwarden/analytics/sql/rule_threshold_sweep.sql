-- uses: flagged_operations
WITH candidates AS (
    SELECT '3' AS event_type, move_seconds AS seconds, *
    FROM flagged_operations WHERE client_id IS NOT NULL
    UNION ALL
    SELECT '4', probing_seconds, * FROM flagged_operations
), variants AS (
    SELECT event_type, unnest([300, 600, 1200, 1800, 3600, 7200, 86400]) AS limit_seconds
    FROM (SELECT unnest(['3', '4']) AS event_type)
)
SELECT v.event_type, limit_seconds, count(seconds) AS findings, count(DISTINCT card_num) AS cards,
    sum(if(oper_result = 'SUCCESS', amt, 0))::DECIMAL(20, 2) AS success_amt
FROM variants v LEFT JOIN candidates c ON c.event_type = v.event_type AND seconds <= limit_seconds
GROUP BY ALL
