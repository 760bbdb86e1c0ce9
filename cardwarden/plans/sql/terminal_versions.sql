-- Every key is looked up in every snapshot; a version starts wherever the answer changes.
-- uses: staged_terminals
WITH states AS (
    SELECT terminal_id, feed_date, if(s.terminal_id IS NULL, NULL, struct_pack(
        terminal_type, terminal_city, terminal_address
    )) AS state
    FROM (SELECT terminal_id, min(feed_date) AS first_seen FROM staged_terminals GROUP BY ALL)
    JOIN (SELECT DISTINCT feed_date FROM terminal_snapshots) ON feed_date >= first_seen
    LEFT JOIN staged_terminals s USING (terminal_id, feed_date)
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY terminal_id ORDER BY feed_date) AS previous
    FROM states
    QUALIFY state IS DISTINCT FROM previous
)
SELECT terminal_id, unnest(coalesce(state, previous)), (state IS NULL)::INT AS deleted_flg,
    feed_date::TIMESTAMP AS effective_from,
    coalesce(lead(feed_date) OVER by_date - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31 23:59:59')
        AS effective_to,
    feed_date,
    CASE WHEN state IS NULL THEN 'deleted' WHEN previous IS NULL THEN 'new' ELSE 'changed' END
        AS change_type
FROM changes
WINDOW by_date AS (PARTITION BY terminal_id ORDER BY feed_date)
