-- Expected rows of validation_report, stated in SQL.
SELECT * FROM report
