-- uses: feed_messages
SELECT msg_id, topic,
       CASE WHEN table_name IS NULL THEN 'other_topic'
            WHEN coalesce(msg_value, '') = '' THEN 'no_value'
            WHEN envelope IS NULL THEN 'unreadable'
            WHEN op = 'd' THEN 'delete'
            ELSE 'no_image' END AS reason,
       length(msg_value)::INT AS value_length
FROM feed_messages
WHERE image IS NULL
