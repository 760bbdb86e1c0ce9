-- uses: named_files
WITH batches AS (
    SELECT office, feed_date,
        count(DISTINCT feed) FILTER (folder = 'inbox'
            AND ends_with(file_path, if(feed = 'transactions', '.txt', '.xlsx')))::INT AS feeds,
        count(DISTINCT feed) FILTER (folder = 'archive' AND ends_with(file_path, '.backup')) = 3
            AS processed
    FROM named_files
    GROUP BY office, feed_date
    HAVING feeds > 0
), judged AS (
    SELECT office, feed_date, feeds,
        CASE WHEN processed THEN 'done' WHEN feeds < 3 THEN 'incomplete'
            WHEN EXISTS (
                FROM batches e
                WHERE e.office = b.office AND e.feed_date < b.feed_date AND e.feeds < 3
                    AND NOT e.processed) THEN 'blocked'
            ELSE 'ready' END AS status
    FROM batches b
)
SELECT *,
    if(status = 'ready', row_number() OVER (PARTITION BY office, status ORDER BY feed_date),
        NULL)::INT AS load_order
FROM judged
