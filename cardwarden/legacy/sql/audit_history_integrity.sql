WITH versions AS (
    SELECT *, count(*) AS copies FROM legacy_card_history WHERE card_num IS NOT NULL GROUP BY ALL
), upright AS (
    FROM versions WHERE effective_from <= effective_to
), cards AS (
    SELECT card_num, count(*) AS versions,
        count(*) FILTER (effective_to = TIMESTAMP '2999-12-31 23:59:59') AS open_rows
    FROM versions
    GROUP BY card_num
), issues AS (
    SELECT card_num, 'repeat' AS issue FROM versions WHERE copies > 1
    UNION SELECT card_num, 'many_open' FROM cards WHERE open_rows > 1
    UNION SELECT card_num, 'none_open' FROM cards WHERE open_rows = 0
    UNION SELECT card_num, 'inverted' FROM versions WHERE effective_from > effective_to
    UNION SELECT card_num, 'overlap' FROM upright a JOIN upright b USING (card_num)
        WHERE a IS DISTINCT FROM b AND a.effective_from BETWEEN b.effective_from AND b.effective_to
    UNION SELECT card_num, 'gap' FROM upright a
        WHERE effective_from - INTERVAL 1 SECOND > (
            SELECT max(b.effective_to) FROM upright b
            WHERE b.card_num = a.card_num AND b.effective_from < a.effective_from)
)
SELECT card_num, issue, cards.versions FROM issues JOIN cards USING (card_num)
