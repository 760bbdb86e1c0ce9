-- uses: final_verdicts, fraud_findings, load_transaction_fact
WITH hits AS (
    SELECT event_type, trans_id FROM fraud_findings UNION SELECT 'all', trans_id FROM fraud_findings
), counted AS (
    SELECT event_type, count(trans_id) AS flagged, count(*) FILTER (label = 1) AS true_hits,
        count(*) FILTER (label = 0) AS false_hits,
        (SELECT count(*) FROM final_verdicts SEMI JOIN load_transaction_fact USING (trans_id)
            WHERE label = 1) - true_hits AS missed
    FROM (SELECT unnest(['1', '2', '3', '4', 'all']) AS event_type)
    LEFT JOIN hits USING (event_type)
    LEFT JOIN final_verdicts USING (trans_id)
    GROUP BY event_type
)
SELECT *, true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
    true_hits / nullif(true_hits + missed, 0) AS hit_recall
FROM counted
