-- Every message with its table (if subscribed), its envelope and its image. Times are UTC.
WITH parsed AS (
    SELECT msg_id, topic, msg_value, make_timestamp(epoch_us(msg_ts)) AS msg_ts,
           nullif(regexp_extract(topic, '^banking_server\.public\.(customers|accounts|transactions)$', 1), '')
               AS table_name,
           CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body
    FROM bank_changes
), unwrapped AS (
    SELECT *, CASE WHEN json_type(body, '$.payload') = 'OBJECT' THEN body -> '$.payload'
                   WHEN json_type(body) = 'OBJECT' THEN body END AS envelope
    FROM parsed
)
SELECT * EXCLUDE (body),
       envelope ->> '$.op' AS op,
       CASE WHEN table_name IS NOT NULL AND len(json_keys(envelope, '$.after')) > 0
            THEN envelope -> '$.after' END AS image
FROM unwrapped
