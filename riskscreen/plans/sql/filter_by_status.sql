-- Expected rows of filter_by_status, stated in SQL.
SELECT * FROM screened WHERE status = 'BLOCKED'
