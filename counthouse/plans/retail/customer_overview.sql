-- uses: utc_transactions
SELECT c.id AS customer_id,
       (SELECT count(*) FROM bank_accounts WHERE customer_id = c.id) AS account_count,
       (SELECT ifnull(sum(balance), 0)::DECIMAL(28, 2) FROM bank_accounts
        WHERE customer_id = c.id AND currency = 'USD') AS usd_balance,
       count(t.id) AS transaction_count,
       sum(if(txn_type = 'DEPOSIT', amount, 0))::DECIMAL(28, 2) AS deposited,
       sum(if(txn_type = 'WITHDRAWAL', amount, 0))::DECIMAL(28, 2) AS withdrawn,
       sum(if(txn_type = 'TRANSFER', amount, 0))::DECIMAL(28, 2) AS transferred,
       count(DISTINCT related_account_id) FILTER (txn_type = 'TRANSFER') AS payee_count,
       max(t.created_at) AS last_activity, ifnull(max(t.created_at) < TIMESTAMP '2025-05-25', true) AS is_dormant
FROM bank_customers c
LEFT JOIN bank_accounts a ON a.customer_id = c.id
LEFT JOIN utc_transactions t ON t.account_id = a.id AND t.status = 'COMPLETED'
GROUP BY c.id
