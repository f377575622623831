-- uses: feed_images, latest_images
WITH uses AS (
    SELECT email, id, min(msg_ts) AS first_seen,
           translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM feed_images
    WHERE table_name = 'customers' AND id IS NOT NULL AND email IS NOT NULL
    GROUP BY email, id
)
SELECT u.email, u.id AS customer_id, if(bool_or(o.email = u.email), 'duplicate', 'case_only') AS finding,
       1 + count(*) FILTER (o.email = u.email) AS customer_count, u.first_seen,
       EXISTS (FROM latest_images s WHERE table_name = 'customers' AND s.id = u.id AND s.email = u.email) AS is_staged
FROM uses u JOIN uses o ON o.folded = u.folded AND o.id <> u.id
GROUP BY u.email, u.id, u.first_seen
