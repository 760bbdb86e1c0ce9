-- The operations with a card and a city, numbered per card, each with the one before.
-- uses: located_operations
SELECT *, row_number() OVER in_order AS position, lag(terminal_city) OVER in_order AS previous_city,
    date_diff('second', lag(trans_date) OVER in_order, trans_date) AS gap_seconds
FROM located_operations
WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL
WINDOW in_order AS (
    PARTITION BY card_num
    ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST, oper_type NULLS FIRST,
        terminal NULLS FIRST)
