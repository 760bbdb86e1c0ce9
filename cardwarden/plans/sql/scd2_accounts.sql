-- uses: account_versions
SELECT * EXCLUDE (feed_date, change_type) FROM account_versions
