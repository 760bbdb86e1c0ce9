-- uses: card_versions, account_versions, client_versions, terminal_versions
SELECT 'cards' AS dimension, feed_date, card_num AS business_key, change_type FROM card_versions
UNION ALL SELECT 'accounts', feed_date, account_num, change_type FROM account_versions
UNION ALL SELECT 'clients', feed_date, client_id, change_type FROM client_versions
UNION ALL SELECT 'terminals', feed_date, terminal_id, change_type FROM terminal_versions
