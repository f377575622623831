-- uses: utc_transactions
WITH payments AS (
    SELECT account_id, amount,
           time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
    FROM utc_transactions
    WHERE txn_type IN ('WITHDRAWAL', 'TRANSFER') AND created_at IS NOT NULL
)
SELECT account_id, period_start, count(*) AS payment_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       CASE WHEN count(*) < 5 THEN 'amount' WHEN sum(amount) < 2500 THEN 'count' ELSE 'both' END AS reason
FROM payments
GROUP BY account_id, period_start
HAVING count(*) >= 5 OR sum(amount) >= 2500
