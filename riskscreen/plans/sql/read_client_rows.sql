-- Expected rows of read_client_rows, stated in SQL.
SELECT row_id, upload_id, line_no, name, age, country, is_verified, transaction_amount, risk_score, notes FROM lines
