-- uses: card_versions
SELECT * EXCLUDE (feed_date, change_type) FROM card_versions
