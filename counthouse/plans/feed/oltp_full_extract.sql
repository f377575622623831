SELECT table_name, id, '2025-06-24_000000' AS run_stamp, parent_id, label, money,
       make_timestamp(epoch_us(created_at)) AS created_at
FROM (
    SELECT 'accounts', id, customer_id, account_type, balance, created_at FROM bank_accounts
    UNION ALL SELECT 'customers', id, NULL, email, NULL, created_at FROM bank_customers
    UNION ALL SELECT 'transactions', id, account_id, txn_type, amount, created_at FROM bank_transactions
) AS exported(table_name, id, parent_id, label, money, created_at)
