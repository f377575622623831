-- uses: feed_changes
WITH delivered AS (
    SELECT * FROM feed_changes WHERE table_name = 'customers' AND op <> 'd'
    QUALIFY msg_id = min(msg_id) OVER (PARTITION BY id, lsn)
), fields AS (
    SELECT id, lsn, committed_at, unnest(['first_name', 'last_name', 'email']) AS field_name,
           unnest([first_name, last_name, email]) AS new_value
    FROM delivered
)
SELECT id AS customer_id, lsn, field_name, committed_at AS changed_at,
       lag(new_value) OVER w AS old_value, new_value
FROM fields
WINDOW w AS (PARTITION BY id, field_name ORDER BY lsn)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
