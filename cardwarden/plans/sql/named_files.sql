-- The files whose path names an office, a folder, a feed and a real date.
SELECT *, split_part(file_path, '/', 1) AS office, split_part(file_path, '/', 2) AS folder,
    regexp_extract(split_part(file_path, '/', 3), '^([a-z_]+)_[0-9]{8}', 1) AS feed,
    try_strptime(regexp_extract(split_part(file_path, '/', 3), '[0-9]{8}'), '%d%m%Y')::DATE
        AS feed_date
FROM inbox_files
WHERE len(string_split(file_path, '/')) = 3 AND office <> '' AND year(feed_date) > 0
    AND feed IN ('transactions', 'terminals', 'passport_blacklist')
