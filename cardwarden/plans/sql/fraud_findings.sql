-- One row per operation and rule that it breaks.
-- uses: flagged_operations
SELECT trans_id, card_num, trans_date AS event_dt, passport, fio, phone,
    unnest(event_types) AS event_type
FROM flagged_operations
