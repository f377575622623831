-- uses: feed_images
SELECT msg_id, table_name, 'balance_not_negative' AS rule_name, id AS record_id, balance AS bad_value
FROM feed_images WHERE table_name = 'accounts' AND balance < 0
UNION ALL
SELECT msg_id, table_name, 'amount_positive', id, amount
FROM feed_images WHERE table_name = 'transactions' AND amount <= 0
