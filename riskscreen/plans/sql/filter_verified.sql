-- Expected rows of filter_verified, stated in SQL.
SELECT row_id, upload_id, name FROM clients WHERE is_verified
