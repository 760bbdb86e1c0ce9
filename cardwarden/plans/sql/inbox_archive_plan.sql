-- uses: named_files, inbox_pending_batches
WITH deliveries AS (
    SELECT office, feed, feed_date,
        office || '/archive/' || feed || strftime(feed_date, '_%d%m%Y') AS stem,
        list(file_path) AS paths,
        list(file_path ORDER BY file_path) FILTER (folder = 'inbox'
            AND ends_with(file_path, if(feed = 'transactions', '.txt', '.xlsx'))) AS leaving
    FROM named_files SEMI JOIN (FROM inbox_pending_batches WHERE status = 'ready')
        USING (office, feed_date)
    GROUP BY office, feed, feed_date
), offered AS (
    SELECT *, [stem || if(n = 0, '', '(' || n || ')') || '.backup' FOR n IN range(len(paths))]
        AS candidates
    FROM deliveries
)
SELECT unnest(leaving) AS file_path, feed_date,
    unnest([name FOR name IN candidates IF NOT list_contains(paths, name)][:len(leaving)])
        AS archive_path
FROM offered
