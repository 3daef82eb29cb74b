-- Expected rows of review_tier, stated in SQL.
SELECT row_id, transaction_amount,
    CASE WHEN transaction_amount > 50000 THEN 'Critical'
         WHEN transaction_amount >= 20000 AND transaction_amount <= 50000 THEN 'High'
         WHEN transaction_amount > 10000 AND transaction_amount < 20000 THEN 'Medium'
         ELSE 'Auto Approved' END AS review_tier
FROM clients WHERE transaction_amount IS NOT NULL
