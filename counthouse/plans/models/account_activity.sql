-- The accounts that get a forecast, with their transactions in the two weeks before and after it.
-- uses: utc_transactions
SELECT account_id,
       count(*) FILTER (created_at::DATE BETWEEN DATE '2025-05-27' AND DATE '2025-06-09') AS recent_count,
       count(*) FILTER (created_at::DATE BETWEEN DATE '2025-06-10' AND DATE '2025-06-23') AS actual_count
FROM utc_transactions
GROUP BY ALL
HAVING min(created_at) < TIMESTAMP '2025-06-10'
