-- Expected rows of screening_summary, stated in SQL.
SELECT CAST(count(*) AS BIGINT) AS total_clients,
    CAST(count(*) FILTER (WHERE status = 'APPROVED') AS BIGINT) AS approved,
    CAST(count(*) FILTER (WHERE status = 'BLOCKED') AS BIGINT) AS blocked,
    CAST(count(*) FILTER (WHERE rag_rating IN ('High', 'Critical')) AS BIGINT) AS high_critical,
    CASE WHEN count(*) = 0 THEN 0.0::DOUBLE ELSE round_even(CAST(count(*) FILTER (WHERE status = 'BLOCKED') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 1000.0::DOUBLE, 0) / 10.0::DOUBLE END AS block_rate_pct
FROM screened
