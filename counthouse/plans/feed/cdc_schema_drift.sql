-- uses: feed_images
WITH fields AS (
    SELECT table_name, msg_ts, unnest(json_keys(image)) AS field_name, unnest(json_type(image, '$.*')) AS kind
    FROM feed_images
)
SELECT table_name, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS image_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       field_name IN ('id', 'created_at') OR CASE table_name
           WHEN 'customers' THEN field_name IN ('first_name', 'last_name', 'email')
           WHEN 'accounts' THEN field_name IN ('customer_id', 'account_type', 'balance', 'currency')
           ELSE field_name IN ('account_id', 'txn_type', 'amount', 'related_account_id', 'status')
       END AS declared
FROM fields
GROUP BY ALL
