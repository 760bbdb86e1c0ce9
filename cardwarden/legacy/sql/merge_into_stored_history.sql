-- uses: staged_cards
WITH first_load AS (
    SELECT min(feed_date)::TIMESTAMP AS load_time, TIMESTAMP '2999-12-31 23:59:59' AS open_end
    FROM card_snapshots
), delivered AS (
    SELECT card_num, account_num FROM staged_cards JOIN first_load ON feed_date = load_time
), stored AS (
    SELECT DISTINCT * FROM legacy_card_history WHERE card_num IS NOT NULL
), open_rows AS (
    SELECT stored.*, count(*) OVER (PARTITION BY card_num) AS open_count
    FROM stored JOIN first_load ON effective_to = open_end AND load_time IS NOT NULL
), added AS (
    SELECT d.*, 0 AS deleted_flg
    FROM delivered d
    ANTI JOIN open_rows o ON o.card_num = d.card_num AND open_count = 1 AND o.deleted_flg = 0
        AND o.account_num IS NOT DISTINCT FROM d.account_num
    UNION ALL
    SELECT card_num, max(account_num), 1
    FROM open_rows ANTI JOIN delivered USING (card_num)
    WHERE deleted_flg = 0
    GROUP BY card_num
)
SELECT stored.* REPLACE (
    if(effective_to = open_end AND card_num IN (SELECT card_num FROM added),
        load_time - INTERVAL 1 SECOND, effective_to) AS effective_to)
FROM stored, first_load
UNION ALL
SELECT added.*, if(card_num IN (SELECT card_num FROM stored), load_time, TIMESTAMP '2001-01-01'),
    open_end
FROM added, first_load
