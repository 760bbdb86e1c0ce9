SELECT passport AS passport_num, try_strptime(entry_date, '%d.%m.%y')::DATE AS entry_dt, feed_date
FROM blacklist_feed
WHERE passport <> ''
    AND regexp_full_match(entry_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}')
    AND entry_dt IS NOT NULL
