-- Expected rows of country_exposure, stated in SQL.
SELECT country, country_score, CAST(count(*) AS BIGINT) AS clients,
    CAST(count(*) FILTER (WHERE status = 'BLOCKED') AS BIGINT) AS blocked,
    CAST(count(*) FILTER (WHERE rag_rating IN ('High', 'Critical')) AS BIGINT) AS high_critical
FROM screened WHERE country_score > 0 GROUP BY country, country_score
