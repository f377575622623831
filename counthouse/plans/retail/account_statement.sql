-- uses: utc_transactions
WITH booked AS (
    SELECT * FROM utc_transactions WHERE status = 'COMPLETED' AND created_at IS NOT NULL
), entries(transaction_id, side, account_id, created_at, signed_amount) AS (
    SELECT id, 'credit', account_id, created_at, amount FROM booked WHERE txn_type = 'DEPOSIT'
    UNION ALL
    SELECT id, 'debit', account_id, created_at, -amount FROM booked WHERE txn_type IN ('WITHDRAWAL', 'TRANSFER')
    UNION ALL
    SELECT id, 'credit', related_account_id, created_at, amount FROM booked
    WHERE txn_type = 'TRANSFER' AND related_account_id IS NOT NULL
)
SELECT *, row_number() OVER w AS line_no, (sum(signed_amount) OVER w)::DECIMAL(28, 2) AS running_net
FROM entries
WINDOW w AS (PARTITION BY account_id ORDER BY created_at, transaction_id, side = 'credit')
