-- uses: ingest_transaction_files
WITH lines AS (
    SELECT *, split_part(file_path, '/', 1) AS office, 1 = row_number() OVER (
        PARTITION BY split_part(file_path, '/', 1), feed_date, trans_id, trans_date, card_num,
            oper_type, amt, oper_result, terminal) AS is_first
    FROM ingest_transaction_files
)
SELECT office, feed_date, count(DISTINCT file_path) AS files, count(*) AS accepted_lines,
    count(*) FILTER (is_first) AS operations,
    (sum(amt) FILTER (is_first))::DECIMAL(20, 2) AS total_amt
FROM lines
GROUP BY office, feed_date
