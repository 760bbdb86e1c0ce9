-- uses: card_visits
SELECT previous_city AS from_city, terminal_city AS to_city, count(*) AS moves,
    count(*) FILTER (gap_seconds <= 3600) AS fast_moves, count(DISTINCT card_num) AS cards,
    min(gap_seconds) AS min_gap, median(gap_seconds)::DOUBLE AS median_gap
FROM card_visits
WHERE previous_city <> terminal_city
GROUP BY ALL
