-- uses: latest_images
SELECT t.id::VARCHAR AS transaction_id, t.account_id::VARCHAR AS account_id,
       a.customer_id::VARCHAR AS customer_id, t.amount_as_sent AS amount,
       t.related_account_id::VARCHAR AS related_account_id, t.status, t.txn_type AS transaction_type,
       t.created_at AS transaction_time, now() AS load_timestamp
FROM latest_images t
LEFT JOIN latest_images a ON a.table_name = 'accounts' AND a.id = t.account_id
WHERE t.table_name = 'transactions' AND t.id IS NOT NULL
