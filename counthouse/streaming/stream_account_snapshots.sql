-- uses: dim_accounts_refresh
SELECT account_id, effective_from AS valid_from, customer_id, account_type, balance, currency, created_at,
       effective_to AS valid_to, effective_from AS updated_at,
       md5(json_object('account_id', account_id, 'at', epoch_us(effective_from))::VARCHAR) AS scd_id
FROM dim_accounts_refresh
