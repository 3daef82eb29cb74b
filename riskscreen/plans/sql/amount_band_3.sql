-- Expected rows of amount_band_3, stated in SQL.
SELECT row_id, transaction_amount, CAST(CASE WHEN transaction_amount <= 10000 THEN 1 WHEN transaction_amount <= 30000 THEN 2 ELSE 3 END AS BIGINT) AS band
FROM clients WHERE transaction_amount IS NOT NULL
