-- Expected rows of screening_job, stated in SQL.
SELECT * FROM job_screened
