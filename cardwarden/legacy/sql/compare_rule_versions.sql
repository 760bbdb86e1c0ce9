-- uses: fraud_findings, detect_passport_as_written, detect_account_as_written
-- uses: detect_city_as_written, detect_probing_as_written
WITH older AS (
    SELECT event_type, card_num, event_dt FROM detect_passport_as_written
    UNION SELECT event_type, card_num, event_dt FROM detect_account_as_written
    UNION SELECT event_type, card_num, event_dt FROM detect_city_as_written
    UNION SELECT event_type, card_num, event_dt FROM detect_probing_as_written
), events AS (
    SELECT event_type, card_num, i.event_dt AS intended, o.event_dt AS as_written
    FROM (SELECT DISTINCT event_type, card_num, event_dt FROM fraud_findings) i
    FULL JOIN older o USING (event_type, card_num, event_dt)
    WHERE card_num IS NOT NULL AND event_dt IS NOT NULL
)
SELECT event_type, card_num, count(*) FILTER (intended = as_written) AS in_both,
    count(*) FILTER (as_written IS NULL) AS only_intended,
    count(*) FILTER (intended IS NULL) AS only_as_written
FROM events
GROUP BY event_type, card_num
