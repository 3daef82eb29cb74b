-- Expected rows of kyc_risk, stated in SQL.
SELECT row_id, is_verified, CAST(CASE WHEN is_verified THEN 0 ELSE 100 END AS BIGINT) AS kyc_score FROM clients
