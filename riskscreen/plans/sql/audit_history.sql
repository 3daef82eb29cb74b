-- Expected rows of audit_history, stated in SQL.
SELECT *, blocked > 0 AS has_blocked,
    CAST(row_number() OVER (ORDER BY "timestamp" DESC, run_id DESC) AS BIGINT) AS position
FROM audit_log
