-- uses: findings_by_run_day, run_days
SELECT event_dt, passport, fio, phone, event_type, min(run_day) AS report_dt,
    CASE WHEN max(run_day) < (SELECT max(run_day) FROM run_days) THEN 'withdrawn'
        WHEN min(run_day) > event_dt::DATE THEN 'late' END AS status
FROM findings_by_run_day
GROUP BY event_dt, passport, fio, phone, event_type
HAVING status IS NOT NULL
