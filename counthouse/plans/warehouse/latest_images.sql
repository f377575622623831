-- Per table and id, the image that staging and the fact keep. A null id is one more id.
-- uses: feed_images
SELECT * FROM feed_images
QUALIFY row_number() OVER (
    PARTITION BY table_name, id
    ORDER BY if(table_name = 'transactions', NULL, created_at) DESC NULLS FIRST, lsn DESC NULLS FIRST, msg_id DESC
) = 1
