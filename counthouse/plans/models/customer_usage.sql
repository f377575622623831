-- The measures by which customers are segmented.
SELECT customer_id, count(*) AS transaction_count, avg(amount) AS mean_amount,
       avg((txn_type = 'DEPOSIT')::INT) AS deposit_share, avg((txn_type = 'TRANSFER')::INT) AS transfer_share
FROM bank_transactions t JOIN bank_accounts a ON a.id = t.account_id
WHERE status = 'COMPLETED' AND amount > 0
GROUP BY ALL
