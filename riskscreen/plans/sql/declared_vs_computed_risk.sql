-- Expected rows of declared_vs_computed_risk, stated in SQL.
SELECT risk_score, rag_rating, CAST(count(*) AS BIGINT) AS clients
FROM screened WHERE risk_score BETWEEN 1 AND 4 GROUP BY risk_score, rag_rating
