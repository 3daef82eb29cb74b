-- Expected rows of audit_record, stated in SQL.
SELECT * FROM job_records
