-- Expected rows of country_risk, stated in SQL.
SELECT c.row_id, c.country,
    CAST(CASE WHEN w.is_sanctioned THEN 100 WHEN NOT w.is_sanctioned THEN 60 ELSE 0 END AS BIGINT) AS country_score,
    CASE WHEN w.is_sanctioned THEN 'Sanctioned jurisdiction' WHEN NOT w.is_sanctioned THEN 'FATF high-risk jurisdiction' ELSE 'Standard jurisdiction' END AS country_note
FROM clients c LEFT JOIN countries w ON c.country = w.country
