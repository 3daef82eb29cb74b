-- Expected rows of decision_totals, stated in SQL.
SELECT upload_id, CAST(count(*) AS BIGINT) AS total_clients,
    CAST(count(*) FILTER (WHERE decision = 'APPROVED') AS BIGINT) AS approved,
    CAST(count(*) FILTER (WHERE decision <> 'APPROVED') AS BIGINT) AS blocked
FROM (
    SELECT upload_id, CASE WHEN NOT is_verified THEN 'KYC' WHEN age < 18 THEN 'AGE'
        WHEN country IN ('Iran', 'North Korea') THEN 'SANCTIONED' WHEN transaction_amount >= 50000 THEN 'LIMIT' ELSE 'APPROVED' END AS decision
    FROM clients WHERE age IS NOT NULL AND transaction_amount IS NOT NULL
) GROUP BY upload_id
