-- uses: flagged_operations
SELECT card_num, trans_id, trans_date AS event_dt, amt,
    trans_date - to_seconds(probing_seconds) AS started_at
FROM flagged_operations
WHERE probing_seconds <= 1200
