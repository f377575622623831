-- uses: utc_transactions
WITH cohorts AS (
    SELECT id, date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM bank_customers WHERE created_at IS NOT NULL
)
SELECT cohort_month, date_trunc('week', t.created_at)::DATE AS week_start, cohort_size,
       count(DISTINCT c.id) AS active_customers, count(DISTINCT c.id) / cohort_size AS active_share
FROM cohorts c
JOIN bank_accounts a ON a.customer_id = c.id
JOIN utc_transactions t ON t.account_id = a.id
WHERE t.status = 'COMPLETED' AND t.created_at IS NOT NULL
GROUP BY cohort_month, week_start, cohort_size
