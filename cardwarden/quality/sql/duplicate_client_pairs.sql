-- DuckDB counts edits in bytes, so the letters of each pair are first mapped to single bytes.
-- uses: scd1_merge_clients
WITH people AS (
    SELECT client_id, date_of_birth, passport_num, regexp_extract_all(
        replace(lower(concat(last_name, first_name, patronymic)), ' ', ''), '(?s).') AS letters
    FROM scd1_merge_clients
    WHERE last_name IS NOT NULL AND first_name IS NOT NULL
)
SELECT a.client_id AS client_a, b.client_id AS client_b,
    levenshtein(
        array_to_string([chr(list_position(list_distinct(a.letters || b.letters), x))
            FOR x IN a.letters], ''),
        array_to_string([chr(list_position(list_distinct(a.letters || b.letters), x))
            FOR x IN b.letters], ''))::INT AS distance,
    (a.passport_num = b.passport_num) IS TRUE AS same_passport
FROM people a JOIN people b ON a.date_of_birth = b.date_of_birth AND a.client_id < b.client_id
WHERE distance <= 2
