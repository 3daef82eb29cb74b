-- Expected rows of audit_append, stated in SQL.
SELECT * FROM audit_log
