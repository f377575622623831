-- uses: feed_images
SELECT id::VARCHAR AS transaction_id, account_id::VARCHAR AS account_id, amount_as_sent AS amount,
       txn_type AS transaction_type, related_account_id::VARCHAR AS related_account_id, status,
       created_at AS transaction_time, now() AS load_timestamp
FROM feed_images
WHERE table_name = 'transactions'
