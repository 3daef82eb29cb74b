-- Expected rows of run_screening, stated in SQL.
SELECT * FROM screened
