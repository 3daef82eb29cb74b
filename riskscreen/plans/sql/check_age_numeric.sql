-- Expected rows of check_age_numeric, stated in SQL.
SELECT upload_id, row_id, line_no, age FROM line_flags WHERE f_age AND upload_id IN (SELECT upload_id FROM checked_uploads)
