-- uses: utc_transactions
SELECT b.id AS transaction_id, b.account_id, b.txn_type, b.amount, b.related_account_id, b.created_at,
       a.id AS repeated_id, a.created_at AS repeated_at
FROM utc_transactions a JOIN utc_transactions b USING (account_id, txn_type, amount, status)
WHERE status = 'COMPLETED' AND a.related_account_id IS NOT DISTINCT FROM b.related_account_id
  AND b.created_at <= a.created_at + INTERVAL 1 MINUTE
  AND (a.created_at < b.created_at OR a.created_at = b.created_at AND a.id < b.id)
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.created_at DESC, a.id DESC) = 1
