-- Expected rows of age_risk, stated in SQL.
SELECT row_id, age, CAST(CASE WHEN age < 18 THEN 100 WHEN age < 25 THEN 30 ELSE 0 END AS BIGINT) AS age_score
FROM clients WHERE age IS NOT NULL
