-- Expected rows of kyc_gate, stated in SQL.
SELECT row_id, CASE WHEN NOT is_verified THEN 'Blocked: KYC not Completed!' WHEN age < 18 THEN 'Blocked: Minor' ELSE 'Approved' END AS kyc_result
FROM clients WHERE age IS NOT NULL
