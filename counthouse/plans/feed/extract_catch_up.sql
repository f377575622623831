-- uses: feed_changes, utc_transactions
WITH deciding AS (
    SELECT * FROM feed_changes
    WHERE table_name = 'transactions' AND committed_at >= TIMESTAMP '2025-06-24'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, msg_id DESC) = 1
)
SELECT id, account_id, txn_type, amount, related_account_id, status, created_at, 'feed' AS origin
FROM deciding WHERE op <> 'd'
UNION ALL
SELECT *, 'extract' FROM utc_transactions WHERE id NOT IN (SELECT id FROM deciding)
