-- What a check of the whole warehouse finds on each run day, knowing the deliveries up to it.
-- uses: run_days, load_transaction_fact, load_blacklist_fact
-- uses: card_versions, account_versions, client_versions, terminal_versions
WITH known AS (
    SELECT o.*, if(t.deleted_flg = 0, t.terminal_city, NULL) AS city,
        if(c.deleted_flg + a.deleted_flg + p.deleted_flg = 0, p, NULL) AS owner, a.valid_to
    FROM (FROM load_transaction_fact JOIN run_days ON feed_date <= run_day) o
    ASOF LEFT JOIN (FROM terminal_versions JOIN run_days ON feed_date <= run_day) t
        ON t.run_day = o.run_day AND t.terminal_id = o.terminal AND o.trans_date >= t.effective_from
    ASOF LEFT JOIN (FROM card_versions JOIN run_days ON feed_date <= run_day) c
        ON c.run_day = o.run_day AND c.card_num = o.card_num AND o.trans_date >= c.effective_from
    ASOF LEFT JOIN (FROM account_versions JOIN run_days ON feed_date <= run_day) a
        ON a.run_day = o.run_day AND a.account_num = c.account_num
        AND o.trans_date >= a.effective_from
    ASOF LEFT JOIN (FROM client_versions JOIN run_days ON feed_date <= run_day) p
        ON p.run_day = o.run_day AND p.client_id = a.client AND o.trans_date >= p.effective_from
), judged AS (
    SELECT run_day, trans_date, owner, list(amt) OVER last_four AS amounts,
        list_where(['1', '2', '3', '4'], [
            (trans_date::DATE >= owner.passport_valid_to OR EXISTS (
                FROM load_blacklist_fact b
                WHERE b.passport_num = owner.passport_num AND b.entry_dt <= trans_date::DATE
                    AND b.feed_date <= run_day)) IS TRUE,
            (owner IS NOT NULL AND trans_date::DATE >= valid_to) IS TRUE,
            (owner IS NOT NULL AND lag(city) OVER visits <> city
                AND lag(trans_date) OVER visits >= trans_date - INTERVAL 1 HOUR) IS TRUE,
            (list(oper_result) OVER last_four = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
                AND amounts = list_reverse_sort(list_distinct(amounts))
                AND min(trans_date) OVER last_four >= trans_date - INTERVAL 20 MINUTE) IS TRUE
        ]) AS event_types
    FROM known
    WHERE card_num IS NOT NULL
    WINDOW visits AS (
        PARTITION BY run_day, card_num, city IS NULL
        ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST,
            oper_type NULLS FIRST, terminal NULLS FIRST
    ), last_four AS (
        PARTITION BY run_day, card_num
        ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST,
            oper_type NULLS FIRST, terminal NULLS FIRST
        ROWS 3 PRECEDING
    )
)
SELECT trans_date AS event_dt, owner.passport_num AS passport,
    owner.last_name || ' ' || owner.first_name || ' ' || owner.patronymic AS fio, owner.phone,
    unnest(event_types) AS event_type, run_day
FROM judged
