-- Subscribed messages with the typed fields of all three tables.
-- uses: feed_messages
WITH texts AS (
    SELECT *, image ->> '$.created_at' AS created_text,
           {'lsn': envelope ->> '$.source.lsn', 'commit_ms': envelope ->> '$.source.ts_ms',
            'before_id': envelope ->> '$.before.id', 'id': image ->> '$.id',
            'customer_id': image ->> '$.customer_id', 'account_id': image ->> '$.account_id',
            'related_account_id': image ->> '$.related_account_id',
            'created_us': image ->> '$.created_at'} AS integer_texts
    FROM feed_messages
    WHERE table_name IS NOT NULL
), integers AS (
    SELECT msg_id, try_cast(regexp_extract(COLUMNS(* EXCLUDE (msg_id)), '^-?\d+$') AS BIGINT)
    FROM (SELECT msg_id, integer_texts.* FROM texts)
)
SELECT msg_id, msg_ts, table_name, op, image, lsn, commit_ms, before_id,
       make_timestamp(commit_ms * 1000) AS committed_at,
       id, customer_id, account_id, related_account_id,
       image ->> '$.first_name' AS first_name,
       image ->> '$.last_name' AS last_name,
       image ->> '$.email' AS email,
       image ->> '$.account_type' AS account_type,
       image ->> '$.currency' AS currency,
       image ->> '$.txn_type' AS txn_type,
       image ->> '$.status' AS status,
       try_cast(image ->> '$.balance' AS DECIMAL(18, 2)) AS balance,
       try_cast(image ->> '$.amount' AS DECIMAL(18, 2)) AS amount,
       CASE WHEN balance IS NOT NULL THEN (image ->> '$.balance')::DOUBLE END AS balance_as_sent,
       CASE WHEN amount IS NOT NULL THEN (image ->> '$.amount')::DOUBLE END AS amount_as_sent,
       make_timestamp(coalesce(created_us,
           CASE WHEN regexp_matches(created_text, 'T.*(Z|[+-]\d\d:\d\d)$')
                THEN epoch_us(try_cast(created_text AS TIMESTAMPTZ)) END)) AS created_at
FROM texts
JOIN integers AS numbers(msg_id, lsn, commit_ms, before_id, id, customer_id, account_id,
                         related_account_id, created_us) USING (msg_id)
