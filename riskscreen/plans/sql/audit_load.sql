-- Expected rows of audit_load, stated in SQL.
SELECT * FROM attempts
