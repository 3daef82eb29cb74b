-- Expected rows of client_names, stated in SQL.
SELECT row_id, name FROM lines
