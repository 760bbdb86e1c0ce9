-- uses: client_links
WITH RECURSIVE reached(origin, client_id) AS (
    SELECT client_id, client_id FROM client_links
    UNION
    SELECT origin, linked_id FROM reached JOIN client_links USING (client_id)
    WHERE origin < linked_id
)
SELECT client_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reached
GROUP BY client_id
