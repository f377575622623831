-- uses: dim_accounts_refresh, dim_customers_refresh
WITH starts AS (
    SELECT account_id, effective_from AS valid_from FROM dim_accounts_refresh
    UNION
    SELECT account_id, c.effective_from
    FROM dim_accounts_refresh a JOIN dim_customers_refresh c USING (customer_id)
    WHERE c.effective_from > a.effective_from AND c.effective_from < coalesce(a.effective_to, 'infinity')
)
SELECT s.account_id, valid_from,
       lead(valid_from) OVER (PARTITION BY s.account_id ORDER BY valid_from) AS valid_to,
       a.customer_id, account_type, balance, first_name, last_name, email,
       c.customer_id IS NOT NULL AS holder_known
FROM starts s
ASOF JOIN dim_accounts_refresh a ON a.account_id = s.account_id AND valid_from >= a.effective_from
ASOF LEFT JOIN dim_customers_refresh c ON c.customer_id = a.customer_id AND valid_from >= c.effective_from
