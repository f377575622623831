-- uses: latest_images
SELECT id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id, account_type,
       balance_as_sent AS balance, currency, created_at, now() AS load_timestamp
FROM latest_images
WHERE table_name = 'accounts'
