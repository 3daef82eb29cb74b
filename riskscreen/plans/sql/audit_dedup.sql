-- Expected rows of audit_dedup, stated in SQL.
SELECT * FROM audit_log
