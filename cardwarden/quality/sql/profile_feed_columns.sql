WITH cells AS (
    SELECT 'transaction_feed' AS tbl_name, feed_date, col_name, value
    FROM transaction_feed UNPIVOT INCLUDE NULLS (value FOR col_name IN (
        transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal))
    UNION ALL
    SELECT 'blacklist_feed', feed_date, col_name, value
    FROM blacklist_feed UNPIVOT INCLUDE NULLS (value FOR col_name IN (passport, entry_date))
    UNION ALL
    SELECT 'terminal_snapshots', feed_date, col_name, value
    FROM terminal_snapshots UNPIVOT INCLUDE NULLS (value FOR col_name IN (
        terminal_id, terminal_type, terminal_city, terminal_address))
    UNION ALL
    SELECT 'card_snapshots', feed_date, col_name, value
    FROM card_snapshots UNPIVOT INCLUDE NULLS (value FOR col_name IN (card_num, account))
    UNION ALL
    SELECT 'account_snapshots', feed_date, col_name, value
    FROM account_snapshots UNPIVOT INCLUDE NULLS (value FOR col_name IN (account, client))
    UNION ALL
    SELECT 'client_snapshots', feed_date, col_name, value
    FROM client_snapshots UNPIVOT INCLUDE NULLS (value FOR col_name IN (
        client_id, last_name, first_name, patronymic, passport_num, phone))
)
SELECT tbl_name, feed_date, col_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(*) FILTER (length(value) > 128) AS too_long_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
