-- Expected rows of client_profile, stated in SQL.
SELECT row_id, name, eligibility, amount_band, country_status,
    CASE WHEN eligibility = 'Eligible' AND country_status = 'CLEAR' AND amount_band < 4 THEN 'APPROVED' ELSE 'BLOCKED' END AS final_decision
FROM (
    SELECT row_id, name,
        CASE WHEN is_verified AND age >= 18 THEN 'Eligible' ELSE 'Ineligible' END AS eligibility,
        CAST(CASE WHEN transaction_amount <= 10000 THEN 1 WHEN transaction_amount <= 30000 THEN 2 ELSE 3 END AS BIGINT) AS amount_band,
        CASE WHEN country IN ('Iran', 'North Korea') THEN 'SANCTIONED' ELSE 'CLEAR' END AS country_status
    FROM clients WHERE age IS NOT NULL AND transaction_amount IS NOT NULL
)
