-- Each enriched operation with the list of the rules that it breaks.
-- uses: enrich_transactions, load_blacklist_fact
WITH measured AS (
    SELECT *,
        CASE WHEN card_num IS NOT NULL AND lag(terminal_city) OVER visits <> terminal_city
            THEN date_diff('second', lag(trans_date) OVER visits, trans_date) END AS move_seconds,
        list(oper_result) OVER last_four AS results,
        list(amt) OVER last_four AS amounts,
        CASE WHEN card_num IS NOT NULL AND results = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
                AND amounts = list_reverse_sort(list_distinct(amounts))
            THEN date_diff('second', min(trans_date) OVER last_four, trans_date)
        END AS probing_seconds
    FROM enrich_transactions
    WINDOW visits AS (
        PARTITION BY card_num, terminal_city IS NULL
        ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST,
            oper_type NULLS FIRST, terminal NULLS FIRST
    ), last_four AS (
        PARTITION BY card_num
        ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST,
            oper_type NULLS FIRST, terminal NULLS FIRST
        ROWS 3 PRECEDING
    )
)
SELECT * EXCLUDE (results, amounts),
    list_where(['1', '2', '3', '4'], [
        (trans_date::DATE >= passport_valid_to OR EXISTS (
            FROM load_blacklist_fact b
            WHERE b.passport_num = passport AND b.entry_dt <= trans_date::DATE)) IS TRUE,
        (client_id IS NOT NULL AND trans_date::DATE >= valid_to) IS TRUE,
        (client_id IS NOT NULL AND move_seconds <= 3600) IS TRUE,
        (probing_seconds <= 1200) IS TRUE
    ]) AS event_types
FROM measured
