-- Every key is looked up in every snapshot; a version starts wherever the answer changes.
-- uses: staged_cards
WITH states AS (
    SELECT card_num, feed_date, if(s.card_num IS NULL, NULL, struct_pack(
        account_num
    )) AS state
    FROM (SELECT card_num, min(feed_date) AS first_seen FROM staged_cards GROUP BY ALL)
    JOIN (SELECT DISTINCT feed_date FROM card_snapshots) ON feed_date >= first_seen
    LEFT JOIN staged_cards s USING (card_num, feed_date)
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY card_num ORDER BY feed_date) AS previous
    FROM states
    QUALIFY state IS DISTINCT FROM previous
)
SELECT card_num, unnest(coalesce(state, previous)), (state IS NULL)::INT AS deleted_flg,
    if(row_number() OVER by_date = 1, TIMESTAMP '2001-01-01', feed_date::TIMESTAMP)
        AS effective_from,
    coalesce(lead(feed_date) OVER by_date - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31 23:59:59')
        AS effective_to,
    feed_date,
    CASE WHEN state IS NULL THEN 'deleted' WHEN previous IS NULL THEN 'new' ELSE 'changed' END
        AS change_type
FROM changes
WINDOW by_date AS (PARTITION BY card_num ORDER BY feed_date)
