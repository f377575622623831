-- Completed transfers that moved money to another account.
-- uses: utc_transactions
SELECT id, account_id AS payer, related_account_id AS payee, amount, created_at
FROM utc_transactions
WHERE txn_type = 'TRANSFER' AND status = 'COMPLETED' AND amount > 0 AND related_account_id <> account_id
