-- uses: client_links, load_blacklist_fact
WITH RECURSIVE nearest(client_id, hops, nearest_listed) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id
    FROM client_snapshots SEMI JOIN load_blacklist_fact USING (passport_num)
    WHERE client_id IS NOT NULL
    UNION ALL
    SELECT linked_id, min(hops) + 1, min(nearest_listed)
    FROM nearest JOIN client_links USING (client_id)
    WHERE linked_id NOT IN (SELECT client_id FROM recurring.nearest)
    GROUP BY linked_id
)
SELECT * FROM nearest
