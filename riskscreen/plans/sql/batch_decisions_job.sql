-- Expected rows of batch_decisions_job, stated in SQL.
SELECT row_id, upload_id, name, country, risk_score,
    CASE WHEN NOT is_verified THEN 'BLOCKED: KYC not verified'
         WHEN age < 18 THEN 'BLOCKED: Underage'
         WHEN country IN ('Iran', 'North Korea') THEN 'BLOCKED: Sanctioned country'
         WHEN transaction_amount >= 50000 THEN 'BLOCKED: Transaction limit crossed'
         ELSE 'APPROVED' END AS decision
FROM clients WHERE age IS NOT NULL AND transaction_amount IS NOT NULL
