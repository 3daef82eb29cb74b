-- Expected rows of search_by_name_literal, stated in SQL.
SELECT row_id, upload_id, name FROM clients WHERE contains(lower(name), lower('a. k'))
