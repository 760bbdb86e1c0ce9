WITH kept AS (
    FROM legacy_card_history
    WHERE card_num IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY card_num, effective_to ORDER BY deleted_flg, account_num DESC NULLS LAST)
)
SELECT card_num, account_num, deleted_flg,
    coalesce(lag(effective_to) OVER (PARTITION BY card_num ORDER BY effective_to)
        + INTERVAL 1 SECOND, TIMESTAMP '2001-01-01') AS effective_from,
    effective_to
FROM kept
