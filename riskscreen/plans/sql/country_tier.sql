-- Expected rows of country_tier, stated in SQL.
SELECT row_id, country,
    CASE WHEN country IN ('Iran', 'North Korea', 'Syria') THEN 'High' WHEN country IN ('Nigeria', 'Pakistan') THEN 'Medium' ELSE 'Low' END AS country_tier
FROM clients
