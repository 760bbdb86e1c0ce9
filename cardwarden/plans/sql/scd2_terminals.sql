-- uses: terminal_versions
SELECT * EXCLUDE (feed_date, change_type) FROM terminal_versions
