-- uses: named_files
WITH files AS (
    SELECT file_path, feed_date, list_filter(
        regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM named_files
    WHERE folder = 'inbox' AND feed = 'transactions' AND ends_with(file_path, '.txt')
), split_lines AS (
    SELECT file_path, feed_date, position, list_transform(
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM files)
    WHERE regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);)+')
), picked AS (
    SELECT l.file_path, l.feed_date,
        ['transaction_id', 'transaction_date', 'card_num', 'oper_type', 'amount', 'oper_result',
            'terminal'] AS wanted,
        list_transform(wanted, lambda name: nullif(l.fields[list_position(h.fields, name)], ''))
            AS v
    FROM split_lines l
    JOIN split_lines h ON h.file_path = l.file_path AND h.position = 1 AND l.position > 1
    WHERE len(l.fields) = len(h.fields)
        AND list_sort(list_filter(h.fields, lambda name: name IN wanted)) = list_sort(wanted)
)
SELECT v[1] AS trans_id, try_strptime(v[2], '%Y-%m-%d %H:%M:%S') AS trans_date, v[3] AS card_num,
    v[4] AS oper_type, try_cast(replace(v[5], ',', '.') AS DECIMAL(10, 2)) AS amt,
    v[6] AS oper_result, v[7] AS terminal, file_path, feed_date
FROM picked
WHERE strftime(trans_date, '%Y-%m-%d %H:%M:%S') = v[2] AND year(trans_date) > 0
    AND regexp_full_match(v[5], '-?[0-9]{1,8}([.,][0-9]{1,2})?')
