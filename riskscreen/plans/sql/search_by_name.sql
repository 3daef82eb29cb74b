-- Expected rows of search_by_name, stated in SQL.
SELECT row_id, upload_id, name FROM clients WHERE regexp_matches(name, 'holdings|ström', 'i')
