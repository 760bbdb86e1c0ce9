-- uses: load_transaction_fact, probing_chain_details
WITH RECURSIVE links AS (
    SELECT DISTINCT ['card', card_num] AS card, ['terminal', terminal] AS terminal
    FROM load_transaction_fact
    WHERE card_num IS NOT NULL AND load_transaction_fact.terminal IS NOT NULL
), arcs AS (
    SELECT *, count(*) OVER (PARTITION BY origin) AS degree
    FROM (SELECT card AS origin, terminal AS target FROM links
        UNION ALL SELECT terminal, card FROM links)
), nodes AS (
    SELECT node, if(is_seed, 1 / count_if(is_seed) OVER (), 0) AS base
    FROM (
        SELECT DISTINCT origin AS node,
            origin[1] = 'card' AND origin[2] IN (SELECT card_num FROM probing_chain_details)
                AS is_seed
        FROM arcs)
), scores(step, node, score) AS (
    SELECT 0, node, base FROM nodes
    UNION ALL
    SELECT step + 1, target, 0.15 * base + 0.85 * sum(score / degree)
    FROM scores JOIN arcs ON origin = scores.node JOIN nodes ON nodes.node = target
    WHERE step < 10
    GROUP BY step, target, base
)
SELECT node[1] AS node_type, node[2] AS node_id, score FROM scores WHERE step = 10
