-- Expected rows of block_reason_counts, stated in SQL.
SELECT trim(split_part(replace(decision, 'BLOCKED: ', ''), '(', 1)) AS reason, CAST(count(*) AS BIGINT) AS clients
FROM screened WHERE status = 'BLOCKED' GROUP BY 1
