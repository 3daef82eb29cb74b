-- Expected rows of check_duplicate_names, stated in SQL.
SELECT upload_id, name, CAST(occurrences AS BIGINT) AS occurrences, first_line_no
FROM dup_names WHERE upload_id IN (SELECT upload_id FROM checked_uploads)
