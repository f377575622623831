-- uses: feed_images
WITH children AS (
    SELECT table_name, id, msg_ts, if(table_name = 'accounts', customer_id, account_id) AS missing_id,
           if(table_name = 'accounts', 'customers', 'accounts') AS parent_table
    FROM feed_images WHERE table_name <> 'customers'
)
SELECT table_name AS child_table, missing_id, count(*) AS image_count, count(DISTINCT id) AS child_count,
       min(msg_ts) AS first_seen
FROM children c
WHERE missing_id IS NOT NULL
  AND NOT EXISTS (FROM feed_images p WHERE p.table_name = c.parent_table AND p.id = c.missing_id)
GROUP BY ALL
