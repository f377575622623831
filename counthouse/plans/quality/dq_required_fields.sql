-- uses: feed_images
WITH required AS (
    SELECT msg_id, table_name, id, to_json(i) AS typed, unnest(CASE table_name
        WHEN 'customers' THEN ['id', 'first_name', 'last_name', 'email']
        WHEN 'accounts' THEN ['id', 'customer_id', 'account_type', 'balance', 'currency']
        ELSE ['id', 'account_id', 'txn_type', 'amount', 'status'] END) AS column_name
    FROM feed_images i
)
SELECT msg_id, column_name, table_name, id AS record_id FROM required WHERE (typed ->> column_name) IS NULL
