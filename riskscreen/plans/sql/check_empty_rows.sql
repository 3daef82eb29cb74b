-- Expected rows of check_empty_rows, stated in SQL.
SELECT upload_id, row_id, line_no FROM line_flags WHERE f_empty AND upload_id IN (SELECT upload_id FROM checked_uploads)
