-- Expected rows of client_at, stated in SQL.
SELECT upload_id, row_id, line_no, name FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no, row_id) AS rn FROM lines
) WHERE rn = 1
