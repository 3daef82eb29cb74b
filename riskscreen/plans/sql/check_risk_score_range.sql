-- Expected rows of check_risk_score_range, stated in SQL.
SELECT upload_id, row_id, line_no, risk_score FROM line_flags WHERE f_risk AND upload_id IN (SELECT upload_id FROM checked_uploads)
