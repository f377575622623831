-- The messages that can be replayed, with the id of their row.
-- uses: feed_records
SELECT *
FROM (SELECT * REPLACE (CASE WHEN op = 'd' THEN before_id WHEN op IN ('r', 'c', 'u') THEN id END AS id)
      FROM feed_records)
WHERE id IS NOT NULL AND lsn IS NOT NULL
