-- Expected rows of eligibility, stated in SQL.
SELECT row_id, CASE WHEN is_verified AND age >= 18 THEN 'Eligible' ELSE 'Ineligible' END AS eligibility
FROM clients WHERE age IS NOT NULL
