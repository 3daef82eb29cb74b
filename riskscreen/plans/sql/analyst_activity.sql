-- Expected rows of analyst_activity, stated in SQL.
SELECT analyst, CAST(count(*) AS BIGINT) AS runs, CAST(sum(total_clients) AS BIGINT) AS total_clients,
    CAST(sum(blocked) AS BIGINT) AS total_blocked,
    CASE WHEN sum(total_clients) = 0 THEN 0.0::DOUBLE
         ELSE round_even(CAST(sum(blocked) AS DOUBLE) / CAST(sum(total_clients) AS DOUBLE) * 1000.0::DOUBLE, 0) / 10.0::DOUBLE END AS block_rate_pct,
    max("timestamp") AS last_run
FROM audit_log GROUP BY analyst
