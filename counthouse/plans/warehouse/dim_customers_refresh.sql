-- uses: nightly_versions
SELECT id::VARCHAR AS customer_id, first_name, last_name, email, created_at,
       effective_from, effective_to, effective_to IS NULL AS is_current
FROM nightly_versions
WHERE table_name = 'customers'
