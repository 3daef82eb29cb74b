-- Expected rows of file_reruns, stated in SQL.
SELECT session_id, file_screened, CAST(count(DISTINCT run_id) AS BIGINT) AS runs, min("timestamp") AS first_run,
    max("timestamp") AS last_run, CAST(count(DISTINCT (tx_limit, min_age)) AS BIGINT) AS threshold_settings
FROM audit_attempts GROUP BY session_id, file_screened HAVING count(DISTINCT run_id) > 1
