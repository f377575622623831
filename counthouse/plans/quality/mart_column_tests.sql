-- uses: latest_images
SELECT *, count(*) AS failing_rows
FROM (
    SELECT 'dim_' || table_name, if(table_name = 'accounts', 'account_id', 'customer_id'), 'not_null', NULL
    FROM latest_images WHERE table_name <> 'transactions' AND id IS NULL
    UNION ALL
    SELECT 'fact_transactions', 'transaction_type', if(txn_type IS NULL, 'not_null', 'accepted_values'), txn_type
    FROM latest_images
    WHERE table_name = 'transactions' AND (txn_type IS NULL OR txn_type NOT IN ('DEPOSIT', 'WITHDRAWAL'))
) AS failures(model, column_name, test_name, failing_value)
GROUP BY ALL
