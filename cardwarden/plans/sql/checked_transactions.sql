-- Every raw transaction line with the first reason to refuse it, if any.
SELECT *,
    CASE
        WHEN coalesce(transaction_date, '') = '' THEN 'missing_time'
        WHEN transaction_date < '0001' OR length(transaction_date) <> 19
            OR transaction_date IS DISTINCT FROM
                strftime(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            THEN 'bad_time'
        WHEN coalesce(amount, '') = '' THEN 'missing_amount'
        WHEN NOT regexp_full_match(amount, '-?[0-9]{1,8}([.,][0-9]{1,2})?') THEN 'bad_amount'
    END AS reason
FROM transaction_feed
