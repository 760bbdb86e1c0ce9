-- uses: client_versions
SELECT * EXCLUDE (feed_date, change_type) FROM client_versions
