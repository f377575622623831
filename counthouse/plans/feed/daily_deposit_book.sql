-- uses: feed_changes
WITH states AS (
    SELECT book_day::DATE AS book_date, op, account_type, currency, balance
    FROM generate_series(DATE '2025-04-01', DATE '2025-06-30', INTERVAL 1 DAY) AS calendar(book_day)
    JOIN feed_changes ON committed_at < book_day + INTERVAL 1 DAY
    WHERE table_name = 'accounts'
    QUALIFY row_number() OVER (PARTITION BY book_day, id ORDER BY lsn DESC, msg_id DESC) = 1
)
SELECT book_date, account_type, currency, count(*) AS account_count,
       sum(coalesce(balance, 0))::DECIMAL(28, 2) AS total_balance
FROM states
WHERE op <> 'd'
GROUP BY ALL
