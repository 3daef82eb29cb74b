-- Expected rows of audit_summary, stated in SQL.
SELECT CAST(count(*) AS BIGINT) AS runs, CAST(coalesce(sum(total_clients), 0) AS BIGINT) AS total_clients,
    CAST(coalesce(sum(blocked), 0) AS BIGINT) AS total_blocked, CAST(count(DISTINCT analyst) AS BIGINT) AS unique_analysts
FROM audit_log
