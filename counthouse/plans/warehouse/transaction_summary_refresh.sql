-- uses: fact_transactions_merge, stg_accounts
SELECT transaction_time::DATE AS transaction_date, account_type, currency, transaction_type, status,
       count(*) AS transaction_count, count(DISTINCT f.customer_id) AS customer_count,
       coalesce(sum(amount::VARCHAR::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS total_amount
FROM fact_transactions_merge f
LEFT JOIN stg_accounts USING (account_id)
GROUP BY ALL
