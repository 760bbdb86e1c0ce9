-- uses: findings_by_run_day
SELECT * EXCLUDE (run_day), min(run_day) AS report_dt FROM findings_by_run_day GROUP BY ALL
