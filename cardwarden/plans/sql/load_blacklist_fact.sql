-- uses: stage_blacklist
SELECT passport_num, entry_dt, min(feed_date) AS feed_date FROM stage_blacklist GROUP BY ALL
