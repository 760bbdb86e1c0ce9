-- uses: scd2_clients
WITH versions AS (
    SELECT client_id, effective_from AS changed_at, last_name, first_name, patronymic,
        date_of_birth::TEXT AS date_of_birth, passport_num,
        passport_valid_to::TEXT AS passport_valid_to, phone
    FROM scd2_clients
    WHERE deleted_flg = 0
)
SELECT client_id, changed_at, attribute, lag(new_value) OVER in_order AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (
    last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone))
WINDOW in_order AS (PARTITION BY client_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
