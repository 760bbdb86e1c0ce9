-- Each ordered pair of clients that ever had the same passport or the same real phone.
WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS value FROM client_snapshots
    UNION
    SELECT client_id, 'phone', nullif(phone, '+7 000 000-00-00') FROM client_snapshots
)
SELECT DISTINCT a.client_id, b.client_id AS linked_id
FROM held a JOIN held b USING (kind, value)
WHERE value <> '' AND a.client_id <> b.client_id
