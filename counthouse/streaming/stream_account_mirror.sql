-- uses: feed_changes
SELECT id AS account_id, lsn, customer_id, account_type, balance, currency, created_at
FROM feed_changes
WHERE table_name = 'accounts'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, msg_id DESC) = 1 AND op <> 'd'
