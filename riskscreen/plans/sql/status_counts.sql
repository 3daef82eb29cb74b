-- Expected rows of status_counts, stated in SQL.
SELECT status, CAST(count(*) AS BIGINT) AS clients FROM screened GROUP BY status
