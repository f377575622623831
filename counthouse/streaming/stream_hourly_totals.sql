-- uses: feed_changes
SELECT date_trunc('hour', created_at) AS hour_start, txn_type, count(*) AS transaction_count,
       sum(coalesce(amount, 0))::DECIMAL(28, 2) AS total_amount, max(amount) AS largest_amount
FROM (SELECT DISTINCT id, created_at, txn_type, amount FROM feed_changes
      WHERE table_name = 'transactions' AND op = 'c' AND created_at IS NOT NULL)
GROUP BY ALL
