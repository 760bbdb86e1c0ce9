-- uses: located_operations
SELECT (3 - grouping(event_day) - grouping(terminal_city) - grouping(terminal_type))::INT AS detail,
    event_day, terminal_city, terminal_type, count(*) AS operations,
    count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
    sum(if(oper_result = 'SUCCESS', amt, 0))::DECIMAL(20, 2) AS success_amt
FROM (SELECT *, trans_date::DATE AS event_day FROM located_operations)
GROUP BY ROLLUP (event_day, terminal_city, terminal_type)
HAVING operations > 0
