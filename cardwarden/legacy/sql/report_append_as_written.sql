-- uses: findings_by_run_day
SELECT * EXCLUDE (run_day), run_day AS report_dt
FROM findings_by_run_day
QUALIFY passport IS NULL OR fio IS NULL OR phone IS NULL
    OR run_day = min(run_day) OVER (PARTITION BY event_dt, passport, fio, phone)
