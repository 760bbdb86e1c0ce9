-- uses: run_days, registered_tables, loaded_rows, daily_fraud_run
WITH stored AS (FROM loaded_rows UNION ALL SELECT 'REP_FRAUD', report_dt FROM daily_fraud_run)
SELECT run_day AS run_date, r.tbl_name,
    (SELECT count(*) FROM stored s WHERE s.tbl_name = r.tbl_name AND s.feed_date <= run_day)
        AS row_count
FROM run_days, registered_tables r
