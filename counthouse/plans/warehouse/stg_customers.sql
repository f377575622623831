-- uses: latest_images
SELECT id::VARCHAR AS customer_id, first_name, last_name, email, created_at, now() AS load_timestamp
FROM latest_images
WHERE table_name = 'customers'
