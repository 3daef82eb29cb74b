-- Expected rows of block_reason, stated in SQL.
SELECT row_id, decision,
    trim(split_part(replace(decision, 'BLOCKED: ', ''), '(', 1)) AS reason
FROM screened WHERE status = 'BLOCKED'
