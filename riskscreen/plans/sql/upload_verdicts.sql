-- Expected rows of upload_verdicts, stated in SQL.
SELECT * FROM verdicts
