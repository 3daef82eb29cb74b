-- Expected rows of amount_band_4, stated in SQL.
SELECT row_id, transaction_amount, CAST(CASE WHEN transaction_amount <= 10000 THEN 1 WHEN transaction_amount <= 30000 THEN 2 WHEN transaction_amount <= 50000 THEN 3 ELSE 4 END AS BIGINT) AS band
FROM clients WHERE transaction_amount IS NOT NULL
