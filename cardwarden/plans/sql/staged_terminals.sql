-- The winning row of each key in each snapshot.
SELECT *
FROM terminal_snapshots
WHERE terminal_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY terminal_id, feed_date
    ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST,
    terminal_address DESC NULLS LAST)
