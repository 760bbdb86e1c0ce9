-- Every key is looked up in every snapshot; a version starts wherever the answer changes.
-- uses: staged_clients
WITH states AS (
    SELECT client_id, feed_date, if(s.client_id IS NULL, NULL, struct_pack(
        last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
    )) AS state
    FROM (SELECT client_id, min(feed_date) AS first_seen FROM staged_clients GROUP BY ALL)
    JOIN (SELECT DISTINCT feed_date FROM client_snapshots) ON feed_date >= first_seen
    LEFT JOIN staged_clients s USING (client_id, feed_date)
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY client_id ORDER BY feed_date) AS previous
    FROM states
    QUALIFY state IS DISTINCT FROM previous
)
SELECT client_id, unnest(coalesce(state, previous)), (state IS NULL)::INT AS deleted_flg,
    if(row_number() OVER by_date = 1, TIMESTAMP '1900-01-01', feed_date::TIMESTAMP)
        AS effective_from,
    coalesce(lead(feed_date) OVER by_date - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31 23:59:59')
        AS effective_to,
    feed_date,
    CASE WHEN state IS NULL THEN 'deleted' WHEN previous IS NULL THEN 'new' ELSE 'changed' END
        AS change_type
FROM changes
WINDOW by_date AS (PARTITION BY client_id ORDER BY feed_date)
