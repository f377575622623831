-- uses: nightly_versions
SELECT id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id, account_type,
       balance_as_sent AS balance, currency, created_at,
       effective_from, effective_to, effective_to IS NULL AS is_current
FROM nightly_versions
WHERE table_name = 'accounts'
