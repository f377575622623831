-- uses: feed_changes
WITH replayed AS (
    SELECT * FROM feed_changes
    WHERE msg_ts < TIMESTAMP '2025-06-24'
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY lsn DESC, msg_id DESC) = 1 AND op <> 'd'
), operational AS (
    SELECT 'customers' AS table_name, * FROM bank_customers
    UNION ALL BY NAME SELECT 'accounts' AS table_name, * FROM bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bank_transactions
), compared AS (
    SELECT table_name, id,
           CASE WHEN f.id IS NULL THEN 'missing_in_feed' WHEN s.id IS NULL THEN 'missing_in_source'
                ELSE 'different' END AS finding,
           concat_ws(',',
               if(f.account_id IS DISTINCT FROM s.account_id, 'account_id', NULL),
               if(f.account_type IS DISTINCT FROM s.account_type, 'account_type', NULL),
               if(f.amount IS DISTINCT FROM s.amount, 'amount', NULL),
               if(f.balance IS DISTINCT FROM s.balance, 'balance', NULL),
               if(epoch_us(f.created_at) IS DISTINCT FROM epoch_us(s.created_at), 'created_at', NULL),
               if(f.currency IS DISTINCT FROM s.currency, 'currency', NULL),
               if(f.customer_id IS DISTINCT FROM s.customer_id, 'customer_id', NULL),
               if(f.email IS DISTINCT FROM s.email, 'email', NULL),
               if(f.first_name IS DISTINCT FROM s.first_name, 'first_name', NULL),
               if(f.last_name IS DISTINCT FROM s.last_name, 'last_name', NULL),
               if(f.related_account_id IS DISTINCT FROM s.related_account_id, 'related_account_id', NULL),
               if(f.status IS DISTINCT FROM s.status, 'status', NULL),
               if(f.txn_type IS DISTINCT FROM s.txn_type, 'txn_type', NULL)) AS differing
    FROM replayed f FULL JOIN operational s USING (table_name, id)
)
SELECT table_name, id, finding, if(finding = 'different', differing, NULL) AS differing_columns
FROM compared
WHERE finding <> 'different' OR differing <> ''
