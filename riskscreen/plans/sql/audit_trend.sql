-- Expected rows of audit_trend, stated in SQL.
SELECT run_id, "timestamp", total_clients,
    CAST(row_number() OVER (ORDER BY "timestamp", run_id) AS BIGINT) AS position
FROM audit_log
