-- uses: stg_customers, stg_accounts, fact_transactions_merge
SELECT c.customer_id, c.email,
       (SELECT count(account_id) FROM stg_accounts a WHERE a.customer_id = c.customer_id) AS account_count,
       count(f.transaction_id) AS transaction_count, max(f.amount) AS largest_amount,
       max(f.transaction_time) AS last_transaction_time
FROM stg_customers c LEFT JOIN fact_transactions_merge f ON f.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id, c.email
