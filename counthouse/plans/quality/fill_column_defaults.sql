-- uses: feed_images
SELECT msg_id, table_name, id AS record_id, ifnull(balance, 0) AS balance, ifnull(currency, 'USD') AS currency,
       NULL AS status, (i.balance IS NULL)::INT + (i.currency IS NULL)::INT AS defaults_used
FROM feed_images i WHERE table_name = 'accounts'
UNION ALL
SELECT msg_id, table_name, id, NULL, NULL, ifnull(status, 'COMPLETED'), (status IS NULL)::INT
FROM feed_images WHERE table_name = 'transactions'
