-- Expected rows of flag_large_amount, stated in SQL.
SELECT row_id, transaction_amount, transaction_amount > 10000 AS is_suspicious FROM clients WHERE transaction_amount IS NOT NULL
