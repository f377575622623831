-- uses: feed_changes
WITH statuses AS (
    SELECT * FROM feed_changes WHERE table_name = 'transactions'
), pending AS (
    SELECT * FROM statuses WHERE status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn, msg_id) = 1
)
SELECT p.id AS transaction_id, p.committed_at AS pending_at,
       if(r.op = 'd', 'DELETED', coalesce(r.status, 'PENDING')) AS outcome,
       r.committed_at AS resolved_at, r.commit_ms - p.commit_ms AS wait_ms
FROM pending p
LEFT JOIN (SELECT * FROM statuses WHERE op = 'd' OR status <> 'PENDING') r ON r.id = p.id AND r.lsn > p.lsn
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY r.lsn, r.msg_id) = 1
