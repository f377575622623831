-- uses: feed_images
WITH runs(run_date) AS (
    VALUES (DATE '2025-06-29'), (DATE '2025-06-30'), (DATE '2025-07-01')
), marts(mart, table_name) AS (
    VALUES ('dim_customers', 'customers'), ('dim_accounts', 'accounts'),
           ('dim_accounts_narrow', 'accounts'), ('fact_transactions', 'transactions')
), staged AS (
    SELECT run_date, table_name, id,
           row(first_name, last_name, email, customer_id, account_type, balance_as_sent) AS tracked
    FROM runs JOIN feed_images ON msg_ts < run_date
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, table_name, id
                               ORDER BY created_at DESC NULLS FIRST, lsn DESC NULLS FIRST, msg_id DESC) = 1
), judged AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY table_name, id ORDER BY run_date) AS adds_row
    FROM staged
), counted AS (
    SELECT run_date, mart, count(id) AS ids, count(id) FILTER (adds_row) AS added_rows
    FROM (SELECT * FROM runs, marts) LEFT JOIN judged USING (run_date, table_name)
    GROUP BY ALL
)
SELECT run_date, mart, (sum(added_rows) OVER (PARTITION BY mart ORDER BY run_date))::BIGINT AS total_rows,
       if(mart = 'fact_transactions', NULL, ids) AS current_rows, added_rows
FROM counted
