-- The messages that carry an image.
-- uses: feed_records
SELECT * FROM feed_records WHERE image IS NOT NULL
