-- uses: feed_images
WITH limits(table_name, column_name, max_length) AS (
    VALUES ('customers', 'first_name', 100), ('customers', 'last_name', 100), ('customers', 'email', 255),
           ('accounts', 'account_type', 50), ('accounts', 'currency', 3),
           ('transactions', 'txn_type', 50), ('transactions', 'status', 20)
), measured AS (
    SELECT limits.*, msg_id, length(rtrim(image ->> column_name, ' '))::INT AS length
    FROM limits LEFT JOIN feed_images USING (table_name)
)
SELECT table_name, column_name, max_length, count(length) AS checked_values, max(length) AS longest,
       count(*) FILTER (length > max_length) AS too_long,
       min(msg_id) FILTER (length > max_length) AS first_msg_id
FROM measured
GROUP BY ALL
