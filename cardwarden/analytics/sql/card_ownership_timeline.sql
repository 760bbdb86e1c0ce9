-- uses: scd2_cards, scd2_accounts, scd2_clients
WITH held AS (
    SELECT card_num, client_id,
        greatest(c.effective_from, a.effective_from, p.effective_from) AS since,
        least(c.effective_to, a.effective_to, p.effective_to) AS until
    FROM scd2_cards c
    JOIN scd2_accounts a USING (account_num)
    JOIN scd2_clients p ON client_id = client
    WHERE c.deleted_flg + a.deleted_flg + p.deleted_flg = 0 AND since <= until
), marked AS (
    SELECT *, since - INTERVAL 1 SECOND
        = lag(until) OVER (PARTITION BY card_num, client_id ORDER BY since) AS continues
    FROM held
)
SELECT card_num, held_from, max(until) AS held_to, client_id
FROM (
    SELECT *, max(if(continues, NULL, since)) OVER (PARTITION BY card_num ORDER BY since)
        AS held_from
    FROM marked)
GROUP BY ALL
