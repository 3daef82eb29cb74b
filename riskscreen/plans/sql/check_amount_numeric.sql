-- Expected rows of check_amount_numeric, stated in SQL.
SELECT upload_id, row_id, line_no, transaction_amount FROM line_flags WHERE f_amount AND upload_id IN (SELECT upload_id FROM checked_uploads)
