-- uses: flagged_operations
WITH terminals AS (
    SELECT terminal_city, terminal, count(*) AS operations,
        count(*) FILTER (list_has_any(event_types, ['3', '4'])) AS flagged,
        count(DISTINCT card_num) FILTER (list_has_any(event_types, ['3', '4'])) AS flagged_cards
    FROM flagged_operations
    WHERE terminal_city IS NOT NULL
    GROUP BY ALL
)
SELECT terminal_city,
    row_number() OVER (
        PARTITION BY terminal_city ORDER BY flagged_cards DESC, flagged DESC, terminal)::INT
        AS city_rank,
    terminal, operations, flagged, flagged_cards
FROM terminals
WHERE flagged > 0
QUALIFY city_rank <= 5
