-- uses: utc_transactions
WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY account_id ORDER BY created_at, id)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM utc_transactions WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY created_at, id) AS session_no
    FROM gaps
)
SELECT account_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM numbered
GROUP BY account_id, session_no
