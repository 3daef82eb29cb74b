-- Expected rows of transaction_risk, stated in SQL.
SELECT row_id, transaction_amount,
    CAST(least(100.0::DOUBLE, round_even(transaction_amount / (50000.0::DOUBLE * 2.0::DOUBLE) * 100.0::DOUBLE, 0)) AS BIGINT) AS tx_score
FROM clients WHERE transaction_amount IS NOT NULL
