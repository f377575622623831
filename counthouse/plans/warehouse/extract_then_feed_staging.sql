-- uses: latest_images
WITH feed AS (
    SELECT table_name, id::VARCHAR AS record_id, 'feed' AS origin, lsn, committed_at,
           if(table_name = 'customers', first_name, NULL) AS first_name,
           if(table_name = 'customers', last_name, NULL) AS last_name,
           if(table_name = 'customers', email, NULL) AS email,
           if(table_name = 'accounts', customer_id::VARCHAR, NULL) AS customer_id,
           if(table_name = 'accounts', account_type, NULL) AS account_type,
           if(table_name = 'accounts', balance_as_sent, NULL) AS balance,
           if(table_name = 'accounts', currency, NULL) AS currency, created_at
    FROM latest_images
    WHERE table_name <> 'transactions'
), extracted AS (
    SELECT 'customers' AS table_name, id::VARCHAR AS record_id, 'extract' AS origin, first_name, last_name, email,
           make_timestamp(epoch_us(created_at)) AS created_at
    FROM bank_customers
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, id::VARCHAR AS record_id, 'extract' AS origin,
           customer_id::VARCHAR AS customer_id, account_type, balance::VARCHAR::DOUBLE AS balance, currency,
           make_timestamp(epoch_us(created_at)) AS created_at
    FROM bank_accounts
), winning_feed AS (
    SELECT f.* EXCLUDE (committed_at)
    FROM feed f LEFT JOIN extracted e USING (table_name, record_id)
    WHERE e.origin IS NULL
       OR coalesce(f.created_at, 'infinity') > coalesce(e.created_at, 'infinity')
       OR f.created_at IS NOT DISTINCT FROM e.created_at AND committed_at >= TIMESTAMP '2025-06-24'
)
SELECT * FROM winning_feed
UNION ALL BY NAME
SELECT * FROM extracted ANTI JOIN winning_feed USING (table_name, record_id)
