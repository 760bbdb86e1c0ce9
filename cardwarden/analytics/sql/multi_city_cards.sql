-- uses: card_visits
SELECT card_num, count(DISTINCT terminal_city) AS cities, count(*) AS operations,
    arg_min(terminal_city, position) AS first_city, min(trans_date) AS first_time,
    min(trans_date) FILTER (previous_city <> terminal_city) AS first_other_time
FROM card_visits
GROUP BY card_num
HAVING cities > 1
