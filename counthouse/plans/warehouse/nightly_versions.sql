-- Customer and account versions, by staging every id anew at every midnight.
-- uses: feed_images
WITH runs AS (
    SELECT DISTINCT (msg_ts::DATE + 1)::TIMESTAMP AS run_time FROM feed_messages
), staged AS (
    SELECT run_time, table_name, id, first_name, last_name, email, customer_id, account_type,
           balance_as_sent, currency, created_at,
           row(first_name, last_name, email, customer_id, account_type, balance_as_sent) AS tracked
    FROM runs JOIN feed_images ON msg_ts < run_time
    WHERE table_name <> 'transactions' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_time, table_name, id
                               ORDER BY created_at DESC NULLS FIRST, lsn DESC NULLS FIRST, msg_id DESC) = 1
), opened AS (
    SELECT * FROM staged
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY table_name, id ORDER BY run_time)
)
SELECT *, run_time AS effective_from,
       lead(run_time) OVER (PARTITION BY table_name, id ORDER BY run_time) AS effective_to
FROM opened
