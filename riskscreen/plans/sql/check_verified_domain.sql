-- Expected rows of check_verified_domain, stated in SQL.
SELECT upload_id, row_id, line_no, is_verified FROM line_flags WHERE f_kyc AND upload_id IN (SELECT upload_id FROM checked_uploads)
