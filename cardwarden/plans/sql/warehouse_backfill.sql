-- uses: registered_tables, loaded_rows, build_fraud_report
WITH stored AS (
    FROM loaded_rows UNION ALL SELECT 'REP_FRAUD', report_dt FROM build_fraud_report
), deliveries AS (
    SELECT feed_date FROM transaction_feed UNION SELECT feed_date FROM blacklist_feed
    UNION SELECT feed_date FROM terminal_snapshots UNION SELECT feed_date FROM card_snapshots
    UNION SELECT feed_date FROM account_snapshots UNION SELECT feed_date FROM client_snapshots
)
SELECT r.tbl_name, (SELECT count(*) FROM stored s WHERE s.tbl_name = r.tbl_name) AS row_count,
    (SELECT coalesce(max(feed_date), DATE '2001-01-01')::TIMESTAMP FROM deliveries) AS last_update
FROM registered_tables r
