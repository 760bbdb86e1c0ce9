-- uses: flagged_operations
WITH RECURSIVE links AS (
    SELECT card_num, terminal FROM flagged_operations
    WHERE terminal IS NOT NULL AND list_has_any(event_types, ['3', '4'])
), labels(card_num, group_id) USING KEY (card_num) AS (
    SELECT DISTINCT card_num, card_num FROM links
    UNION ALL
    SELECT other.card_num, min(offered.group_id)
    FROM labels offered
    JOIN links own ON own.card_num = offered.card_num
    JOIN links other ON other.terminal = own.terminal
    JOIN recurring.labels known ON known.card_num = other.card_num
    WHERE offered.group_id < known.group_id
    GROUP BY other.card_num
), grouped AS (
    FROM links JOIN labels USING (card_num)
), totals AS (
    SELECT group_id, count(DISTINCT card_num) AS cards, count(DISTINCT terminal) AS terminals,
        count(*) AS operations
    FROM grouped
    GROUP BY group_id
)
SELECT 'card' AS node_type, card_num AS node_id, totals.* FROM grouped JOIN totals USING (group_id)
UNION
SELECT 'terminal', terminal, totals.* FROM grouped JOIN totals USING (group_id)
