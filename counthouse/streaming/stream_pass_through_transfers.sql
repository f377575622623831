-- uses: settled_transfers
SELECT a.id AS in_id, b.id AS out_id, a.payer AS from_account, a.payee AS account_id, b.payee AS to_account,
       a.amount, a.created_at AS in_at, b.created_at AS out_at
FROM settled_transfers a
JOIN settled_transfers b ON b.payer = a.payee AND b.amount = a.amount
WHERE b.created_at > a.created_at AND b.created_at <= a.created_at + INTERVAL 60 MINUTE
