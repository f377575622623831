-- The transaction table with its times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM bank_transactions
