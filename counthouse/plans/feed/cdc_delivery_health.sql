-- uses: feed_changes
WITH judged AS (
    SELECT *, epoch_ms(date_trunc('millisecond', msg_ts)) - commit_ms AS lag_ms,
           row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY msg_ts, msg_id) AS delivery,
           max(lsn) OVER (PARTITION BY table_name, id ORDER BY msg_ts, msg_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_lsn
    FROM feed_changes
)
SELECT table_name, msg_ts::DATE AS arrival_date, count(*) AS change_count,
       count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (delivery > 1) AS redelivered,
       count(*) FILTER (earlier_lsn > lsn) AS out_of_order,
       count(*) FILTER (lag_ms > 60000) AS late,
       max(lag_ms) AS max_lag_ms
FROM judged
GROUP BY ALL
