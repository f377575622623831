-- uses: feed_changes
WITH delivered AS (
    SELECT *, row(customer_id, account_type, balance, currency) AS state
    FROM feed_changes WHERE table_name = 'accounts'
    QUALIFY msg_id = min(msg_id) OVER (PARTITION BY id, lsn)
), boundaries AS (
    SELECT * FROM delivered
    WINDOW w AS (PARTITION BY id ORDER BY lsn)
    QUALIFY op = 'd' OR coalesce(lag(op) OVER w, 'd') = 'd' OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT id AS account_id, lsn, customer_id, account_type, balance, currency, committed_at AS valid_from,
       lead(committed_at) OVER w AS valid_to,
       lead(if(op = 'd', 'delete', 'update')) OVER w AS ended_by
FROM boundaries
WINDOW w AS (PARTITION BY id ORDER BY lsn)
QUALIFY op <> 'd'
