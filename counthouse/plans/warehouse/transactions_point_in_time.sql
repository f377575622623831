-- uses: dim_accounts_refresh, utc_transactions
SELECT t.id AS transaction_id, t.account_id, t.created_at, v.effective_from, v.customer_id, v.account_type,
       v.balance, c.customer_id AS current_customer_id
FROM utc_transactions t
LEFT JOIN dim_accounts_refresh v
       ON v.account_id = t.account_id::VARCHAR AND v.effective_from <= t.created_at
      AND t.created_at < coalesce(v.effective_to, TIMESTAMP 'infinity')
LEFT JOIN dim_accounts_refresh c ON c.account_id = t.account_id::VARCHAR AND c.is_current
