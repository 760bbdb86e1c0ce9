-- uses: stage_blacklist
WITH deliveries AS (
    SELECT feed_date,
        lead(feed_date) OVER (PARTITION BY date_trunc('month', feed_date) ORDER BY feed_date)
            AS dropped_on
    FROM blacklist_feed
    GROUP BY feed_date
), dropped AS (
    SELECT passport_num, entry_dt, dropped_on FROM stage_blacklist JOIN deliveries USING (feed_date)
    WHERE dropped_on IS NOT NULL
    EXCEPT FROM stage_blacklist
)
SELECT *,
    (SELECT min(feed_date) FROM stage_blacklist s
        WHERE s.passport_num = d.passport_num AND s.entry_dt = d.entry_dt
            AND feed_date > dropped_on) AS returned_on
FROM dropped d
