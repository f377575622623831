-- Follows every route, not just the earliest arrival at each account.
-- uses: settled_transfers
WITH RECURSIVE routes(account_id, reached_at, transfers) AS (
    SELECT account_id, min(created_at), 0 FROM utc_transactions
    WHERE txn_type = 'DEPOSIT' AND status = 'REVERSED' AND created_at IS NOT NULL GROUP BY account_id
    UNION
    SELECT payee, created_at, transfers + 1
    FROM routes JOIN settled_transfers ON payer = account_id AND created_at > reached_at
    WHERE transfers < 6
)
SELECT account_id, min(reached_at) AS earliest_at, min(transfers) AS fewest_transfers FROM routes GROUP BY ALL
