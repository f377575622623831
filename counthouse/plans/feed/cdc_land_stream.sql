-- uses: feed_images
SELECT msg_id, table_name, msg_ts::DATE AS landing_date, id::VARCHAR AS record_id, created_at
FROM feed_images
