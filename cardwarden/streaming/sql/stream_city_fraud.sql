-- uses: card_visits
SELECT card_num, trans_id, trans_date AS event_dt, terminal_city, previous_city, gap_seconds
FROM card_visits
WHERE previous_city <> terminal_city AND gap_seconds <= 3600
