-- The winning row of each key in each snapshot.
SELECT *
FROM client_snapshots
WHERE client_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY client_id, feed_date
    ORDER BY update_dt DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
    patronymic DESC NULLS LAST, date_of_birth DESC NULLS LAST, passport_num DESC NULLS LAST,
    passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST, create_dt DESC NULLS LAST)
